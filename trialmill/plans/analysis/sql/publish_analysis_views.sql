SELECT view_name, row_count
FROM (
    SELECT count(*) AS cleaned, cleaned AS types, cleaned AS split_conditions,
        coalesce(sum(len(string_split(conditions, '|'))), 0)::BIGINT AS exploded_conditions,
        count(duration) AS dated, dated AS with_duration,
        count(ended) FILTER (study_status = 'COMPLETED') AS completed,
        count(ended) FILTER (study_status = 'COMPLETED' AND contains(lower(conditions), 'diabetes'))
            AS with_keyword,
        with_keyword AS with_year
    FROM typed_rows
) UNPIVOT (row_count FOR view_name IN (COLUMNS(*)))
