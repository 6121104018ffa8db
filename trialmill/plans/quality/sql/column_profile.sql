WITH names AS (
    SELECT column_name
    FROM (SELECT count(COLUMNS(* EXCLUDE trial_id)) FROM trials)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT column_name, value, count(*) AS n
    FROM trials UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE trial_id)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(value) AS distinct_values,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counted USING (column_name)
GROUP BY ALL
