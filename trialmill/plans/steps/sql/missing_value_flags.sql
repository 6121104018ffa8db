SELECT trial_id, (enrolled IS NULL)::INT AS no_enrollment, (began IS NULL)::INT AS no_start_date,
    (ended IS NULL)::INT AS no_completion_date
FROM typed_rows
