SELECT column_name, conforming, total,
    round_even(100 * conforming / nullif(total, 0), 0)::INT AS pct
FROM (
    SELECT coalesce(count_if(COLUMNS('_date$') SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}'), 0)::BIGINT,
        count(*) AS total
    FROM trials
) UNPIVOT (conforming FOR column_name IN (start_date, completion_date))
