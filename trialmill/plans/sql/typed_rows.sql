-- Every row of the export, with its retyped values and its duration beside the raw texts.
SELECT *, abs(signed_months) AS duration
FROM (
    SELECT *,
        CASE WHEN began <= ended
             THEN date_diff('month', began, ended) - (day(ended) < day(began))::INT
             ELSE date_diff('month', began, ended) + (day(began) < day(ended))::INT
        END AS signed_months
    FROM (
        SELECT *,
            TRY_CAST(regexp_extract(enrollment, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1)
                     AS INT) AS enrolled,
            CASE WHEN start_date SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}' AND start_date > '0001'
                 THEN TRY_CAST(left(start_date || '-01', 10) AS DATE) END AS began,
            CASE WHEN completion_date SIMILAR TO '[0-9]{4}(-[0-9]{2}){1,2}'
                     AND completion_date > '0001'
                 THEN TRY_CAST(left(completion_date || '-01', 10) AS DATE) END AS ended
        FROM trials
    )
)
