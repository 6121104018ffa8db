WITH reports AS (
    SELECT DISTINCT ON (trial_id) lower(trim(sponsor, ' ')) AS sponsor,
        date_diff('day', ended, posted_at::DATE) AS delay
    FROM typed_updates
    WHERE study_status = 'COMPLETED' AND change_type <> 'DELETE'
        AND trial_id NOT IN (SELECT trial_id FROM trials WHERE study_status = 'COMPLETED')
    ORDER BY posted_at, update_id
)
SELECT sponsor, count(*) AS trial_count, avg(delay) AS mean_delay_days,
    median(delay) AS median_delay_days, max(delay) AS max_delay_days
FROM reports
WHERE sponsor <> '' AND delay IS NOT NULL
GROUP BY sponsor
