WITH items AS (
    SELECT DISTINCT trial_id, item, lower(trim(item, ' ')) AS condition
    FROM (SELECT trial_id, unnest(string_split(conditions, '|')) AS item FROM trials)
)
SELECT condition, count(DISTINCT trial_id) AS trial_count, count(DISTINCT item) AS spellings,
    first(item ORDER BY uses DESC, item) AS usual_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY item) AS uses FROM items)
WHERE condition <> ''
GROUP BY ALL
