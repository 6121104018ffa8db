SELECT trial_id, study_type, duration, q3 + 3 * (q3 - q1) AS fence
FROM (
    SELECT *, quantile_cont(duration, 0.25) OVER (PARTITION BY study_type) AS q1,
        quantile_cont(duration, 0.75) OVER (PARTITION BY study_type) AS q3
    FROM typed_trials
    WHERE duration IS NOT NULL
)
WHERE duration > fence
