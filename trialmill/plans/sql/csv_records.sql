-- Every record of the archived downloads, with its fields as a list and under their names.
SELECT file_id, file_name, fetched_at, position, fields,
    CASE WHEN fields[1] SIMILAR TO '[0-9]{1,18}' THEN TRY_CAST(fields[1] AS BIGINT) END AS trial_id,
    fields[2] AS study_title, fields[3] AS study_status, fields[4] AS brief_summary,
    fields[5] AS conditions, fields[6] AS interventions, fields[7] AS sponsor,
    fields[8] AS collaborators, fields[9] AS enrollment, fields[10] AS funder_type,
    fields[11] AS study_type, fields[12] AS study_design, fields[13] AS start_date,
    fields[14] AS completion_date
FROM (
    SELECT *,
        [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
         FOR field IN regexp_extract_all(
             regexp_replace(record, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_id, file_name, fetched_at,
            unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
        FROM (
            SELECT *,
                [line FOR line IN regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+')
                 IF line <> chr(13)] AS records
            FROM export_files
        )
    )
    WHERE position > 0
)
