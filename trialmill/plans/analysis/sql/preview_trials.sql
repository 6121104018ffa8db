SELECT trial_id, conditions, interventions, enrollment AS raw_enrollment, enrolled AS enrollment,
    start_date AS raw_start, began AS start_date,
    completion_date AS raw_completion, ended AS completion_date
FROM typed_trials
ORDER BY trial_id
LIMIT 20
