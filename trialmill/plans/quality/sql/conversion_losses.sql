SELECT column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS lost_rows, count(DISTINCT value) AS distinct_values, min(value) AS example
FROM (
    SELECT 'enrollment' AS column_name, enrollment AS value FROM typed_rows WHERE enrolled IS NULL
    UNION ALL SELECT 'start_date', start_date FROM typed_rows WHERE began IS NULL
    UNION ALL SELECT 'completion_date', completion_date FROM typed_rows WHERE ended IS NULL
)
WHERE value IS NOT NULL
GROUP BY ALL
