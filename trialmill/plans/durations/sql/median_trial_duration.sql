SELECT if(grouping(study_type) = 0, 'type', 'all') AS scope, study_type, count(*) AS row_count,
    avg(duration) AS mean, quantile_cont(duration, 0.25) AS p25,
    quantile_cont(duration, 0.5) AS median, quantile_cont(duration, 0.75) AS p75,
    quantile_cont(duration, 0.99) AS p99
FROM typed_rows
WHERE duration IS NOT NULL
GROUP BY ROLLUP (study_type)
HAVING count(*) > 0
