WITH numbered AS (
    SELECT trial_id, posted_at, if(change_type = 'DELETE', 'DELETED', study_status) AS state,
        row_number() OVER (PARTITION BY trial_id ORDER BY posted_at, update_id) AS place
    FROM typed_updates
), runs AS (
    SELECT trial_id, state, min(place) AS place, min(posted_at) AS valid_from, count(*) AS updates
    FROM (SELECT *,
              place - row_number() OVER (PARTITION BY trial_id, state ORDER BY place) AS island
          FROM numbered)
    GROUP BY trial_id, state, island
)
SELECT trial_id, (row_number() OVER in_turn)::INT AS period_no, state, valid_from,
    lead(valid_from) OVER in_turn AS valid_to, updates
FROM runs
WINDOW in_turn AS (PARTITION BY trial_id ORDER BY place)
