SELECT trial_id, enrollment, enrolled FROM typed_rows
