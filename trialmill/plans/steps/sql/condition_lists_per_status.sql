SELECT study_status, count(conditions) AS with_conditions FROM trials GROUP BY ALL
