SELECT trial_id, unnest(string_split(conditions, '|')) AS condition FROM trials
