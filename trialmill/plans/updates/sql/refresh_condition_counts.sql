WITH lists AS (
    SELECT false AS is_new, conditions FROM typed_trials
    UNION ALL SELECT true, conditions FROM typed_trials ANTI JOIN trial_updates USING (trial_id)
    UNION ALL SELECT true, conditions FROM newest_updates WHERE change_type <> 'DELETE'
)
SELECT condition, count(*) FILTER (NOT is_new) AS old_frequency,
    count(*) FILTER (is_new) AS new_frequency
FROM (SELECT is_new, unnest(string_split(conditions, '|')) AS condition FROM lists)
GROUP BY ALL
