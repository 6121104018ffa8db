WITH subjects AS (
    SELECT study_type, least(ended, DATE '2025-01-16') AS last_seen,
        date_diff('month', began, last_seen) - (day(last_seen) < day(began))::INT AS months,
        study_status = 'COMPLETED' AND ended <= DATE '2025-01-16' AS is_event
    FROM typed_trials
    WHERE began <= DATE '2025-01-16' AND coalesce(ended >= began, true)
), steps AS (
    SELECT study_type, months, at_risk, count(*) AS events
    FROM (SELECT *, count(*) OVER (PARTITION BY study_type ORDER BY months DESC) AS at_risk
          FROM subjects)
    WHERE is_event
    GROUP BY ALL
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY study_type ORDER BY months) AS survival
FROM steps
