SELECT file_id, count(fields) AS records,
    count(*) FILTER (len(fields) = 14 AND trial_id IS NOT NULL) AS accepted,
    count(*) FILTER (len(fields) < 14) AS too_few,
    count(*) FILTER (len(fields) > 14) AS too_many,
    count(*) FILTER (len(fields) = 14 AND trial_id IS NULL) AS bad_id
FROM export_files LEFT JOIN csv_records USING (file_id)
GROUP BY ALL
