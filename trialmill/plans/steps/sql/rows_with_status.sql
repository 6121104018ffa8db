SELECT trial_id, study_status FROM trials WHERE study_status = 'COMPLETED'
