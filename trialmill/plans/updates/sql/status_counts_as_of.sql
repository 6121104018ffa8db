WITH calendar AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(posted_at)), max(posted_at), INTERVAL 1 MONTH)
    )::DATE AS month
    FROM trial_updates
), versions AS (
    SELECT trial_id, study_status, change_type, posted_at, update_id FROM trial_updates
    UNION ALL
    SELECT trial_id, study_status, 'UPSERT', TIMESTAMP '-infinity', 0 FROM trials
)
SELECT month, study_status, count(*) AS trial_count
FROM (
    SELECT DISTINCT ON (month, trial_id) *
    FROM calendar JOIN versions ON posted_at < month + INTERVAL 1 MONTH
    ORDER BY posted_at DESC, update_id DESC
)
WHERE change_type <> 'DELETE'
GROUP BY ALL
