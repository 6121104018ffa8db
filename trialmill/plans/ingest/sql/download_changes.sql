WITH newest AS (
    SELECT DISTINCT ON (trial_id) * FROM csv_records
    WHERE len(fields) = 14 AND trial_id IS NOT NULL
    ORDER BY fetched_at DESC, file_id DESC, position DESC
), downloaded AS (
    SELECT trial_id, name, coalesce(value, '') AS value
    FROM (SELECT * EXCLUDE (file_id, file_name, fetched_at, position, fields) FROM newest)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE trial_id)))
), loaded AS (
    SELECT trial_id, name, coalesce(value, '') AS value
    FROM trials UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE trial_id)))
)
SELECT trial_id, if(trial_id IN (SELECT trial_id FROM trials), 'changed', 'new') AS change,
    if(trial_id IN (SELECT trial_id FROM trials), differing, NULL) AS changed_columns
FROM (
    SELECT trial_id,
        string_agg(name, ',' ORDER BY list_position(
            ['study_title', 'study_status', 'brief_summary', 'conditions', 'interventions',
             'sponsor', 'collaborators', 'enrollment', 'funder_type', 'study_type',
             'study_design', 'start_date', 'completion_date'], name)) AS differing
    FROM (FROM downloaded EXCEPT FROM loaded)
    GROUP BY ALL
)
