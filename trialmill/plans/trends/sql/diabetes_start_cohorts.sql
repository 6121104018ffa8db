SELECT year(began)::INT AS start_year, count(*) AS started,
    count(*) FILTER (study_status = 'COMPLETED') AS completed,
    count(*) FILTER (study_status IN ('TERMINATED', 'WITHDRAWN')) AS stopped,
    started - completed - stopped AS unfinished, started / any_value(total) AS share_of_starts
FROM (SELECT *, count(*) OVER (PARTITION BY year(began)) AS total FROM typed_rows)
WHERE began IS NOT NULL AND contains(lower(conditions), 'diabetes')
GROUP BY start_year
