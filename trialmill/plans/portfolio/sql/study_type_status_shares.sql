SELECT CASE grouping(study_type, study_status)
        WHEN 0 THEN 'type_status' WHEN 1 THEN 'type' WHEN 2 THEN 'status' ELSE 'all'
    END AS level,
    study_type, study_status, count(*) AS frequency,
    100 * count(*) / (SELECT count(*) FROM trials) AS pct
FROM trials
GROUP BY CUBE (study_type, study_status)
HAVING count(*) > 0
