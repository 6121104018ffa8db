WITH periods AS (
    SELECT trial_id, condition, began, ended FROM listed_conditions WHERE ended >= began
)
SELECT own.trial_id, own.condition, count(*) - 1 AS overlapping,
    count(*) FILTER (other.began <= own.began) - 1 AS running_at_start
FROM periods own
JOIN periods other
    ON own.condition = other.condition AND other.began <= own.ended AND other.ended >= own.began
GROUP BY ALL
