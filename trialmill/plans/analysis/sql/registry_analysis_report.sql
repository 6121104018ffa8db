WITH lengths AS (
    SELECT date_diff('month', earlier, later) - (day(later) < day(earlier))::INT AS duration
    FROM (SELECT least(began, ended) AS earlier, greatest(began, ended) AS later
          FROM typed_records WHERE began IS NOT NULL AND ended IS NOT NULL)
), shapes AS (
    SELECT round_even(
        100 * coalesce(count_if(COLUMNS('_date$') SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}'), 0)
        / nullif(count(*), 0), 0)
    FROM typed_records
), missing AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT trial_id, study_title, study_status, brief_summary, conditions, interventions,
              sponsor, collaborators, enrolled AS enrollment, funder_type, study_type, study_design,
              began AS start_date, ended AS completion_date
          FROM typed_records)
)
SELECT section, label, value::BIGINT AS value
FROM (
    SELECT 'rows' AS section, 'all' AS label, count(*) AS value FROM typed_records
    UNION ALL
    SELECT 'conformance', * FROM shapes UNPIVOT INCLUDE NULLS (pct FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nulls', * FROM missing UNPIVOT (absent FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'types', study_type, count(*) FROM typed_records GROUP BY study_type
    UNION ALL
    (SELECT 'conditions', item, count(*)
     FROM (SELECT unnest(string_split(conditions, '|')) AS item FROM typed_records)
     GROUP BY item ORDER BY count(*) DESC, item LIMIT 10)
    UNION ALL
    SELECT 'mean_duration', 'months', round(avg(duration)) FROM lengths
    UNION ALL
    SELECT 'durations', duration::VARCHAR, count(*) FROM lengths GROUP BY duration
    UNION ALL
    SELECT 'diabetes', year(ended)::VARCHAR, count(*) FROM typed_records
    WHERE study_status = 'COMPLETED' AND ended IS NOT NULL AND conditions ILIKE '%diabetes%'
    GROUP BY year(ended)
)
