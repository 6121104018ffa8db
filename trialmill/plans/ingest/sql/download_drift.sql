WITH newest AS (
    SELECT DISTINCT ON (trial_id) * FROM typed_records
    WHERE len(fields) = 14 AND trial_id IS NOT NULL
    ORDER BY fetched_at DESC, file_id DESC, position DESC
), names AS (
    SELECT unnest(['study_status', 'study_type', 'funder_type', 'conditions', 'interventions',
                   'enrollment', 'start_date', 'completion_date']) AS column_name,
        unnest(range(8)) AS place
), held AS (
    SELECT is_new, place, list_distinct([v FOR v IN found IF v <> '']) AS found
    FROM (
        SELECT is_new, unnest(range(8)) AS place, unnest([
            [study_status], [study_type], [funder_type],
            [lower(trim(v, ' ')) FOR v IN string_split(coalesce(conditions, ''), '|')],
            [lower(trim(v, ' ')) FOR v IN string_split(coalesce(interventions, ''), '|')],
            [enrolled::VARCHAR], [epoch(began)::VARCHAR], [epoch(ended)::VARCHAR]]) AS found
        FROM (SELECT false AS is_new, * FROM typed_trials
              UNION ALL BY NAME SELECT true AS is_new, * FROM newest)
    )
), gaps AS (
    SELECT place, v,
        count(*) FILTER (NOT is_new) / nullif(sum(count(*) FILTER (NOT is_new)) OVER whole, 0)
        - count(*) FILTER (is_new) / nullif(sum(count(*) FILTER (is_new)) OVER whole, 0) AS gap
    FROM (SELECT is_new, place, unnest(found) AS v FROM held)
    GROUP BY place, v
    WINDOW whole AS (PARTITION BY place)
), distances AS (
    SELECT place, if(place >= 5, max(abs(so_far)), sum(abs(gap)) / 2) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY place ORDER BY TRY_CAST(v AS DOUBLE)) AS so_far
          FROM gaps)
    GROUP BY place
), missing AS (
    SELECT place, avg((len(found) = 0)::INT) FILTER (NOT is_new) AS old_missing,
        avg((len(found) = 0)::INT) FILTER (is_new) AS new_missing
    FROM held GROUP BY place
)
SELECT column_name, old_missing, new_missing, distance
FROM names LEFT JOIN missing USING (place) LEFT JOIN distances USING (place)
