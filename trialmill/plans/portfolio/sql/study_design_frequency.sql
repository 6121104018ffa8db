WITH stated AS (
    SELECT trial_id, study_type, trim(split_part(piece, ':', 1), ' ') AS attribute,
        nullif(trim(piece[instr(piece, ':') + 1:], ' '), '') AS setting
    FROM (SELECT trial_id, study_type, unnest(string_split(study_design, '|')) AS piece FROM trials)
    WHERE contains(piece, ':') AND attribute <> ''
)
SELECT study_type, attribute, setting, count(DISTINCT trial_id) AS trial_count,
    trial_count / any_value(total) AS share
FROM (
    SELECT *, count(DISTINCT trial_id) OVER (PARTITION BY study_type, attribute) AS total
    FROM stated
)
GROUP BY study_type, attribute, setting
