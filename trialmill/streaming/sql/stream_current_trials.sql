SELECT trial_id, update_id, posted_at, study_status, study_type, conditions,
    enrolled AS enrollment, began AS start_date, ended AS completion_date
FROM newest_updates
WHERE change_type <> 'DELETE'
