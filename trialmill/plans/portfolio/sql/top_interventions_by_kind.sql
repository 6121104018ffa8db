SELECT kind, name,
    row_number() OVER (PARTITION BY kind ORDER BY count(DISTINCT trial_id) DESC, name)::INT AS rank,
    count(DISTINCT trial_id) AS trial_count
FROM (
    SELECT trial_id,
        if(contains(item, ':'), upper(trim(split_part(item, ':', 1), ' ')), NULL) AS kind,
        lower(trim(item[instr(item, ':') + 1:], ' ')) AS name
    FROM (SELECT trial_id, unnest(string_split(interventions, '|')) AS item FROM trials)
)
WHERE name <> ''
GROUP BY kind, name
QUALIFY rank <= 10
