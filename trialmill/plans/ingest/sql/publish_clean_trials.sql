SELECT year(ended)::INT AS completion_year, count(*) AS row_count,
    count(DISTINCT trial_id) AS trial_count, sum(enrolled)::BIGINT AS enrollment_sum,
    min(began) AS first_start
FROM typed_rows
GROUP BY ALL
