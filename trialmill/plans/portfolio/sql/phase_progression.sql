WITH starts AS (
    SELECT DISTINCT condition, lower(trim(tried, ' ')) AS intervention, began,
        trim(piece, ' ') AS phase
    FROM (SELECT trial_id, condition, unnest(string_split(interventions, '|')) AS tried
          FROM listed_conditions)
    JOIN (SELECT trial_id, began, unnest(string_split(study_design, '|')) AS piece
          FROM typed_trials) USING (trial_id)
    WHERE began IS NOT NULL AND intervention <> '' AND intervention NOT LIKE '%placebo%'
), first AS (
    SELECT condition, intervention, min(began) AS day_1 FROM starts
    WHERE phase = 'Phase: 1' GROUP BY ALL
), second AS (
    SELECT condition, intervention, min(began) AS day_2 FROM starts NATURAL JOIN first
    WHERE phase = 'Phase: 2' AND began > day_1 GROUP BY ALL
), third AS (
    SELECT condition, intervention, min(began) AS day_3 FROM starts NATURAL JOIN second
    WHERE phase = 'Phase: 3' AND began > day_2 GROUP BY ALL
)
SELECT condition, count(day_1) AS reached_1, count(day_2) AS reached_2, count(day_3) AS reached_3,
    avg(day_2 - day_1) AS mean_days_to_2, avg(day_3 - day_2) AS mean_days_to_3
FROM first NATURAL LEFT JOIN second NATURAL LEFT JOIN third
GROUP BY condition
