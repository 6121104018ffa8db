SELECT study_type, count(*) AS trial_count, count(duration) AS dated_trials,
    avg(duration) AS mean_duration
FROM typed_trials
GROUP BY ALL
