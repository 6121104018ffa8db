SELECT from_status, to_status, count(*) AS changes, count(DISTINCT trial_id) AS trial_count
FROM (
    SELECT trial_id, study_status AS to_status,
        lag(study_status) OVER (PARTITION BY trial_id ORDER BY posted_at, update_id) AS from_status
    FROM typed_updates
    WHERE change_type <> 'DELETE' AND study_status IS NOT NULL
)
WHERE from_status <> to_status
GROUP BY ALL
