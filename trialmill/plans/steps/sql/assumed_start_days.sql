SELECT trial_id, start_date, start_date || '-01' AS first_day
FROM trials
WHERE length(start_date) = 7
