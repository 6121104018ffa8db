WITH types AS (SELECT allowed_value FROM allowed_values WHERE column_name = 'study_type')
SELECT DISTINCT ON (trial_id) trial_id, shift, near[4 + shift] AS enrollment,
    near[5 + shift] AS funder_type, near[6 + shift] AS study_type, near[7 + shift] AS study_design,
    near[8 + shift] AS start_date, near[9 + shift] AS completion_date
FROM (
    SELECT trial_id, unnest([1, -1, 2, -2, 3, -3]) AS shift,
        [interventions, sponsor, collaborators, enrollment, funder_type, study_type, study_design,
         start_date, completion_date] AS near
    FROM trials
    WHERE study_type IS NULL OR study_type NOT IN (FROM types)
)
WHERE near[6 + shift] IN (FROM types)
ORDER BY abs(shift), shift DESC
