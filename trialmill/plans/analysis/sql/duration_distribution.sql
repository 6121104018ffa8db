SELECT duration, count(*) AS frequency
FROM typed_rows
WHERE duration IS NOT NULL
GROUP BY ALL
ORDER BY duration DESC
