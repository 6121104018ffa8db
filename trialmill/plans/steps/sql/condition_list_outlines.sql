SELECT trial_id, len(items)::INT AS list_size, items[1] AS first_item, items[-1] AS last_item
FROM (SELECT trial_id, string_split(conditions, '|') AS items FROM trials)
