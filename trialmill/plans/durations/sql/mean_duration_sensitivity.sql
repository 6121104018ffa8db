WITH dated AS (FROM typed_rows WHERE duration IS NOT NULL)
SELECT 'all' AS variant, count(*) AS row_count, avg(duration) AS mean_duration FROM dated
UNION ALL
SELECT 'forward_only', count(*), avg(duration) FROM dated WHERE ended >= began
UNION ALL
SELECT 'full_dates', count(*), avg(duration) FROM dated
WHERE length(start_date || completion_date) = 20
UNION ALL
SELECT 'completed', count(*), avg(duration) FROM dated WHERE study_status = 'COMPLETED'
UNION ALL
SELECT 'without_tail', count(*), avg(duration) FROM dated
WHERE duration <= (
    SELECT min(duration)
    FROM (SELECT duration FROM dated
          QUALIFY 100 * count(*) OVER (ORDER BY duration) >= 99 * count(*) OVER ())
)
