SELECT trial_id, study_status, ended AS completion_date
FROM typed_rows
WHERE study_status = 'COMPLETED' AND ended IS NOT NULL
