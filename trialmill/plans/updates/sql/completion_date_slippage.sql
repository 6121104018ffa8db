SELECT year(t.ended)::INT AS due_year, count(*) AS trial_count,
    count(*) FILTER (u.ended > t.ended) AS postponed,
    count(*) FILTER (u.ended < t.ended) AS advanced,
    count(*) FILTER (year(u.ended) <> year(t.ended)) AS moved_year,
    avg(u.ended - t.ended) AS mean_slip_days
FROM typed_trials t JOIN newest_updates u USING (trial_id)
WHERE change_type <> 'DELETE' AND t.ended IS NOT NULL AND u.ended IS NOT NULL
GROUP BY ALL
