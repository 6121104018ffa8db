SELECT trial_id, start_date FROM trials WHERE start_date SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}'
