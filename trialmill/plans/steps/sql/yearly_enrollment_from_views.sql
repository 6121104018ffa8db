SELECT year(ended)::INT AS year, count(*) AS study_count, sum(enrolled)::BIGINT AS enrollment
FROM typed_rows
WHERE study_status = 'COMPLETED' AND ended IS NOT NULL
GROUP BY ALL
