SELECT * EXCLUDE (file_id, file_name, fetched_at, position, fields) REPLACE (fields[1] AS trial_id)
FROM csv_records
