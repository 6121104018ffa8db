SELECT year(ended)::INT AS year, count(*) FILTER (is_exact) AS study_count,
    count(*) FILTER (is_exact AND regexp_matches(conditions, '[Dd]iabetes')) AS usual_case,
    count(*) FILTER (is_exact AND 'diabetes' IN regexp_extract_all(text, '[\pL\p{Nd}]+'))
        AS whole_word,
    count(*) AS any_status_spelling
FROM (SELECT *, study_status = 'COMPLETED' AS is_exact, lower(conditions) AS text FROM typed_rows)
WHERE contains(text, 'diabetes') AND ended IS NOT NULL AND trim(study_status, ' ') ILIKE 'completed'
GROUP BY ALL
