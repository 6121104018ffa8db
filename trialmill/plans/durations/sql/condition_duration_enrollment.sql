SELECT condition, count(*) AS trial_count, avg(duration) AS mean_duration,
    median(duration::DOUBLE) AS median_duration,
    median(enrolled::DOUBLE) FILTER (enrolled >= 0) AS median_enrollment
FROM listed_conditions
GROUP BY ALL
HAVING count(*) >= 5
