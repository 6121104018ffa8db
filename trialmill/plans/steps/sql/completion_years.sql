SELECT trial_id, ended AS completion_date, year(ended)::INT AS year FROM typed_rows
