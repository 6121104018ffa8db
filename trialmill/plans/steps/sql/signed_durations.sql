SELECT trial_id, began AS start_date, ended AS completion_date, signed_months
FROM typed_rows
WHERE duration IS NOT NULL
