SELECT avg(duration) AS mean_duration, avg(enrolled) AS mean_enrollment FROM typed_rows
