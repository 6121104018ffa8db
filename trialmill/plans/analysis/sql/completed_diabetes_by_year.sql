SELECT year(ended)::INT AS year, count(*) AS study_count
FROM typed_rows
WHERE study_status = 'COMPLETED' AND ended IS NOT NULL AND contains(lower(conditions), 'diabetes')
GROUP BY ALL
ORDER BY year DESC
