SELECT trial_id, study_title, study_status, brief_summary, conditions, interventions, sponsor,
    collaborators, enrolled AS enrollment, funder_type, study_type, study_design,
    start_date, completion_date
FROM typed_rows
