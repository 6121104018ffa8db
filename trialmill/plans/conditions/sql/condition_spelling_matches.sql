-- DuckDB measures edit distance in bytes, so each pair's characters are first renumbered as ASCII.
WITH unknown AS (
    SELECT condition, count(*) AS trial_count
    FROM listed_conditions
    WHERE length(condition) >= 6 AND condition NOT IN (
        SELECT lower(name)
        FROM (SELECT unnest(list_append(synonyms, term)) AS name FROM condition_terms)
        WHERE name IS NOT NULL)
    GROUP BY ALL
), close AS (
    SELECT *, string_split(condition, '') AS written, string_split(lower(term), '') AS meant,
        list_distinct(written || meant) AS alphabet
    FROM unknown
    JOIN condition_terms ON length(term) BETWEEN length(condition) - 2 AND length(condition) + 2
    WHERE levenshtein(condition, lower(term))
        <= 2 + strlen(condition || lower(term)) - length(condition || lower(term))
)
SELECT DISTINCT ON (condition) condition, term_id, term,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN written], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN meant], '')
    )::INT AS distance,
    trial_count
FROM close
WHERE distance <= 2
ORDER BY distance, term_id
