SELECT column_name, bad_value,
    CASE WHEN EXISTS (FROM allowed_values a
                      WHERE a.column_name = c.column_name
                          AND a.allowed_value = upper(trim(bad_value, ' '))) THEN 'spelling'
         WHEN bad_value IN (SELECT allowed_value FROM allowed_values) THEN 'shifted'
         ELSE 'junk'
    END AS cause,
    frequency, first_trial_id
FROM (
    SELECT column_name, bad_value, count(*) AS frequency, min(trial_id) AS first_trial_id
    FROM trials UNPIVOT (bad_value FOR column_name IN (study_status, study_type, funder_type))
    GROUP BY ALL
) c
WHERE NOT EXISTS (
    FROM allowed_values a WHERE a.column_name = c.column_name AND a.allowed_value = bad_value
)
