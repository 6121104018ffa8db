SELECT study_status, count(*) AS frequency
FROM trials
GROUP BY ALL
ORDER BY frequency DESC, study_status NULLS LAST
