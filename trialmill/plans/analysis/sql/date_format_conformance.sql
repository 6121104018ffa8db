SELECT column_name, full_dates, month_dates, full_dates + month_dates AS conforming, total,
    round_even(100 * conforming / nullif(total, 0), 0)::INT AS pct
FROM (
    SELECT 'start_date' AS column_name, count(*) AS total,
        count(*) FILTER (start_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS full_dates,
        count(*) FILTER (start_date SIMILAR TO '[0-9]{4}-[0-9]{2}') AS month_dates
    FROM trials
    UNION ALL
    SELECT 'completion_date', count(*),
        count(*) FILTER (completion_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        count(*) FILTER (completion_date SIMILAR TO '[0-9]{4}-[0-9]{2}')
    FROM trials
)
