SELECT trial_id, conditions, interventions, start_date, completion_date FROM trials
