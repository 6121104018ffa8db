SELECT trial_id, signed_months, duration FROM typed_rows WHERE duration IS NOT NULL
