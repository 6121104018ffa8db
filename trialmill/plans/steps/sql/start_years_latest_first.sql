SELECT year(began)::INT AS start_year, count(*) AS frequency
FROM typed_rows
WHERE began IS NOT NULL
GROUP BY ALL
ORDER BY start_year DESC
