SELECT floor(avg(duration) + 0.5) AS average_duration, avg(duration) AS exact_mean,
    count(duration) AS row_count
FROM typed_rows
