WITH periods AS (
    SELECT date_trunc('month', began) AS first_month, date_trunc('month', ended) AS last_month
    FROM typed_trials
    WHERE ended >= began
), calendar AS (
    SELECT unnest(
        generate_series(min(first_month), max(last_month), INTERVAL 1 MONTH)
    )::DATE AS month
    FROM periods
)
SELECT month, count(*) FILTER (first_month = month) AS started,
    count(*) FILTER (last_month = month) AS ended, count(first_month) AS active
FROM calendar LEFT JOIN periods ON month BETWEEN first_month AND last_month
GROUP BY ALL
