WITH names AS (
    SELECT unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM (SELECT ['trial_id', 'study_title', 'study_status', 'brief_summary', 'conditions',
                  'interventions', 'sponsor', 'collaborators', 'enrollment', 'funder_type',
                  'study_type', 'study_design', 'start_date', 'completion_date'] AS header)
), cells AS (
    SELECT unnest(fields) AS value, generate_subscripts(fields, 1) AS place FROM csv_records
), counts AS (
    SELECT column_name, count(value) AS non_null,
        count(*) FILTER (value SIMILAR TO '[+-]?[0-9]{1,18}') AS integer_values,
        count(*) FILTER (value SIMILAR TO '[+-]?[0-9]{1,18}(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AS number_values,
        count(TRY_CAST(value AS DATE))
            FILTER (value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND value > '0001') AS date_values
    FROM names LEFT JOIN cells USING (place)
    GROUP BY ALL
)
SELECT column_name,
    CASE non_null WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint'
        WHEN number_values THEN 'double' WHEN date_values THEN 'date' ELSE 'string'
    END AS inferred_type,
    non_null, integer_values, number_values, date_values
FROM counts
