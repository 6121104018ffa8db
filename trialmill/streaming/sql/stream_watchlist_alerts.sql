SELECT DISTINCT trial_id, topic
FROM trial_updates
JOIN watch_keywords ON keyword <> '' AND contains(lower(conditions), lower(keyword))
WHERE change_type <> 'DELETE' AND study_status = 'COMPLETED'
