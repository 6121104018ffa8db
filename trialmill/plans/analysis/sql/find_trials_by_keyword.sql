SELECT trial_id, conditions,
    array_to_string(
        [item FOR item IN string_split(conditions, '|') IF contains(lower(item), 'diabetes')], '|'
    ) AS matched,
    began AS start_date, ended AS completion_date, year(ended)::INT AS year
FROM typed_trials
WHERE study_status = 'COMPLETED' AND ended IS NOT NULL AND contains(lower(conditions), 'diabetes')
