WITH tagged AS (
    SELECT trial_id, condition, count(*) OVER (PARTITION BY condition) AS total
    FROM listed_conditions
)
SELECT a.condition AS condition_a, b.condition AS condition_b, count(*) AS pair_trials,
    a.total AS trials_a, b.total AS trials_b,
    count(*) * (SELECT count(DISTINCT trial_id) FROM tagged) / (a.total * b.total) AS lift
FROM tagged a JOIN tagged b ON a.trial_id = b.trial_id AND a.condition < b.condition
GROUP BY a.condition, b.condition, a.total, b.total
HAVING count(*) >= 3
