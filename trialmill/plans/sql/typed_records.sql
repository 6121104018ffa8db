-- Every downloaded record, with its retyped values beside the raw texts.
SELECT *,
    TRY_CAST(regexp_extract(enrollment, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1)
             AS INT) AS enrolled,
    CASE WHEN start_date SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}' AND start_date > '0001'
         THEN TRY_CAST(left(start_date || '-01', 10) AS DATE) END AS began,
    CASE WHEN completion_date SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}' AND completion_date > '0001'
         THEN TRY_CAST(left(completion_date || '-01', 10) AS DATE) END AS ended
FROM csv_records
