SELECT posted_at::DATE - days_back AS window_start, count(*) AS updates,
    count(*) FILTER (change_type = 'DELETE') AS deletions,
    count(*) FILTER (change_type <> 'DELETE' AND study_status = 'COMPLETED') AS completed,
    count(*) FILTER (received_at > posted_at + INTERVAL 24 HOURS) AS late
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM typed_updates)
GROUP BY ALL
