SELECT intervention, count(*) AS frequency
FROM (SELECT unnest(string_split(interventions, '|')) AS intervention FROM trials)
GROUP BY ALL
ORDER BY frequency DESC, intervention
LIMIT 10
