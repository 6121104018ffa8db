SELECT trial_id, start_date, if(length(start_date) = 7, 'month', 'day') AS read_as FROM trials
