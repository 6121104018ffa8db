SELECT condition, intervention,
    row_number() OVER (PARTITION BY condition ORDER BY count(*) DESC, intervention)::INT AS rank,
    count(*) AS trial_count, count(*) / total AS share
FROM (
    SELECT DISTINCT trial_id, condition, total,
        lower(trim(unnest(string_split(interventions, '|')), ' ')) AS intervention
    FROM (SELECT *, count(*) OVER (PARTITION BY condition) AS total FROM listed_conditions)
)
WHERE total >= 5 AND intervention <> ''
GROUP BY condition, intervention, total
QUALIFY rank <= 3
