SELECT trial_id, list_name, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item,
    len(items)::INT AS list_size
FROM (
    SELECT trial_id, 'conditions' AS list_name, string_split(conditions, '|') AS items FROM trials
    UNION
    SELECT trial_id, 'interventions', string_split(interventions, '|') FROM trials
)
