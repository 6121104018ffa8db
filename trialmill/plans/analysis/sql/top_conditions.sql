SELECT condition, count(*) AS frequency
FROM (SELECT unnest(string_split(conditions, '|')) AS condition FROM trials)
GROUP BY ALL
ORDER BY frequency DESC, condition
LIMIT 10
