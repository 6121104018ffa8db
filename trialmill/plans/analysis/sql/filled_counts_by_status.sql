SELECT study_status, count(*) AS row_count, count(conditions) AS with_conditions,
    count(interventions) AS with_interventions, count(enrolled) AS with_enrollment,
    count(began) AS with_start, count(ended) AS with_completion, count(duration) AS with_both_dates
FROM typed_rows
GROUP BY ALL
