WITH ranked AS (
    SELECT year(began)::INT AS year, condition, count(*) AS trial_count,
        row_number() OVER (PARTITION BY year(began) ORDER BY count(*) DESC, condition)::INT AS rank
    FROM listed_conditions
    WHERE began IS NOT NULL
    GROUP BY year(began), condition
)
SELECT r.year, r.condition, r.rank, r.trial_count, earlier.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.year = r.year - 1 AND earlier.condition = r.condition
WHERE r.rank <= 10
