SELECT trial_id, length(start_date)::INT AS start_date_length,
    length(completion_date)::INT AS completion_date_length
FROM trials
