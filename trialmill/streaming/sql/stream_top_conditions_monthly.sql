SELECT month, condition,
    row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, condition)::INT AS rank,
    count(*) AS trial_count
FROM (
    SELECT DISTINCT trial_id, date_trunc('month', posted_at)::DATE AS month,
        lower(trim(unnest(string_split(conditions, '|')), ' ')) AS condition
    FROM trial_updates
    WHERE change_type <> 'DELETE'
)
WHERE condition <> ''
GROUP BY month, condition
QUALIFY rank <= 10
