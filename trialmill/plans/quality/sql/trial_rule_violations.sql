SELECT trial_id, rule
FROM (
    SELECT trial_id, ended < began AS reversed_dates,
        study_status = 'COMPLETED' AND ended IS NULL AS completed_without_date,
        study_status = 'COMPLETED' AND ended > DATE '2025-01-16' AS completed_in_future,
        enrolled < 0 AS negative_enrollment,
        coalesce(trim(conditions, ' |'), '') = '' AS no_conditions
    FROM typed_trials
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE trial_id)))
WHERE broken
