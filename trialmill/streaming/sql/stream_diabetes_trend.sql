SELECT year(ended)::INT AS year, count(*) AS study_count
FROM (
    (FROM newest_updates WHERE change_type <> 'DELETE')
    UNION ALL BY NAME
    (FROM typed_trials ANTI JOIN trial_updates USING (trial_id))
)
WHERE study_status = 'COMPLETED' AND ended IS NOT NULL AND contains(lower(conditions), 'diabetes')
GROUP BY ALL
