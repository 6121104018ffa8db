-- Every trial with each of its normalised conditions.
SELECT DISTINCT * EXCLUDE (item), lower(trim(item, ' ')) AS condition
FROM (
    SELECT trial_id, study_status, interventions, sponsor, enrolled, began, ended, duration,
        unnest(string_split(conditions, '|')) AS item
    FROM typed_trials
)
WHERE trim(item, ' ') <> ''
