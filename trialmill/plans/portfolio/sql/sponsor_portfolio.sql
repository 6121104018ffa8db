WITH volumes AS (
    SELECT lower(trim(sponsor, ' ')) AS name, count(*) AS trial_count,
        count(*) FILTER (study_status = 'COMPLETED') AS completed,
        coalesce(sum(enrolled) FILTER (enrolled >= 0), 0)::BIGINT AS total_enrollment
    FROM typed_trials
    GROUP BY ALL
), studied AS (
    SELECT lower(trim(sponsor, ' ')) AS name, condition, count(*) AS n
    FROM listed_conditions
    GROUP BY ALL
)
SELECT name AS sponsor, trial_count, completed, total_enrollment,
    count(condition) AS condition_count,
    first(condition ORDER BY n DESC, condition) AS top_condition
FROM volumes LEFT JOIN studied USING (name)
WHERE name <> ''
GROUP BY ALL
