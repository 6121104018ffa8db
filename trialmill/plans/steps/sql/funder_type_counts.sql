SELECT funder_type, count(*) AS frequency FROM trials GROUP BY ALL
