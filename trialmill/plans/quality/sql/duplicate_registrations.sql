SELECT trial_id, min(trial_id) OVER study AS first_trial_id, count(*) OVER study AS group_size
FROM (
    SELECT trial_id, began,
        regexp_replace(lower(trim(study_title, ' ')), ' +', ' ', 'g') AS title,
        regexp_replace(lower(trim(sponsor, ' ')), ' +', ' ', 'g') AS leader
    FROM typed_trials
)
WHERE title <> '' AND leader <> '' AND began IS NOT NULL
WINDOW study AS (PARTITION BY title, leader, began)
QUALIFY group_size > 1
