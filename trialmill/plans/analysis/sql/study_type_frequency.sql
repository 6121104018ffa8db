SELECT study_type, count(*) AS frequency
FROM trials
GROUP BY ALL
ORDER BY frequency DESC, study_type NULLS LAST
