SELECT trial_id, start_date, if(length(start_date) = 10, began, NULL) AS exact_date FROM typed_rows
