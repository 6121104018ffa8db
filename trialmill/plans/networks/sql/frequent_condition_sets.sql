WITH RECURSIVE everything AS (
    SELECT count(DISTINCT trial_id) AS total FROM listed_conditions
), held(trial_id, members, trial_count) AS (
    SELECT trial_id, [condition], count(*) OVER (PARTITION BY condition) FROM listed_conditions
    UNION ALL
    SELECT trial_id, list_append(members, condition),
        count(*) OVER (PARTITION BY members, condition)
    FROM held JOIN listed_conditions USING (trial_id)
    WHERE condition > members[-1] AND len(members) < 4 AND trial_count >= 3
)
SELECT DISTINCT array_to_string(members, '|') AS condition_set, len(members)::INT AS set_size,
    trial_count, trial_count / (FROM everything) AS support
FROM held
WHERE len(members) > 1 AND trial_count >= 3 AND trial_count * 10000 >= (FROM everything)
