SELECT trial_id, began AS start_date, ended AS completion_date, duration, signed_months,
    7 IN (length(t.start_date), length(t.completion_date)) AS day_assumed
FROM typed_trials t
WHERE duration IS NOT NULL
