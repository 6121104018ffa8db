WITH found AS (
    SELECT year(ended) AS year, trial_id FROM typed_rows
    WHERE study_status = 'COMPLETED' AND contains(lower(conditions), 'diabetes')
), series AS (
    SELECT year::INT AS year, count(trial_id) AS study_count
    FROM (SELECT unnest(generate_series(min(year), max(year))) AS year FROM found)
    LEFT JOIN found USING (year)
    GROUP BY ALL
)
SELECT year, study_count, study_count - lag(study_count) OVER (ORDER BY year) AS change,
    change / nullif(study_count - change, 0) AS growth,
    avg(study_count) OVER (ORDER BY year ROWS 2 PRECEDING) AS moving_average,
    study_count = max(study_count) OVER () AS is_peak
FROM series
