SELECT trial_id, study_status, conditions, interventions, sponsor, enrollment, study_type,
    start_date, completion_date, update_id AS last_update_id
FROM (
    (FROM newest_updates WHERE change_type <> 'DELETE')
    UNION BY NAME
    (FROM trials ANTI JOIN trial_updates USING (trial_id))
)
