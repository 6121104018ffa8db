SELECT unnest(['start_date', 'start_date', 'completion_date', 'completion_date']) AS column_name,
    unnest(['full_dates', 'month_dates', 'full_dates', 'month_dates']) AS pattern_name,
    unnest([
        count(*) FILTER (start_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        count(*) FILTER (start_date SIMILAR TO '[0-9]{4}-[0-9]{2}'),
        count(*) FILTER (completion_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        count(*) FILTER (completion_date SIMILAR TO '[0-9]{4}-[0-9]{2}')
    ]) AS matches
FROM trials
