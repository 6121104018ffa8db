WITH used AS (
    SELECT row_number() OVER (ORDER BY trial_id) AS row_no, lower(conditions) AS text,
        year(ended)::INT AS year, count(*) OVER (PARTITION BY year(ended)) AS total
    FROM typed_rows
    WHERE study_status = 'COMPLETED' AND ended IS NOT NULL
)
SELECT topic, year, count(DISTINCT row_no) AS study_count, study_count / total AS share
FROM used JOIN watch_keywords ON keyword <> '' AND contains(text, lower(keyword))
GROUP BY topic, year, total
