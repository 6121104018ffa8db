SELECT * EXCLUDE (file_id, file_name, fetched_at, position, fields) FROM csv_records
