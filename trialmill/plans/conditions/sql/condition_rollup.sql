WITH items AS (
    SELECT trial_id,
        lower(array_to_string(regexp_extract_all(item, '[\pL\p{Nd}]+'), ' ')) AS wording
    FROM (SELECT trial_id, unnest(string_split(conditions, '|')) AS item FROM typed_trials)
), names AS (
    SELECT term_id, regexp_extract_all(name, '[\pL\p{Nd}]+') AS words,
        lower(array_to_string(words, ' ')) AS phrase
    FROM (SELECT term_id, unnest(list_append(synonyms, term)) AS name FROM condition_terms)
), best AS (
    SELECT wording, first(term_id ORDER BY len(words) DESC, term_id) AS term_id
    FROM (SELECT DISTINCT wording, unnest(string_split(wording, ' ')) AS word FROM items)
    JOIN names ON word = lower(words[1]) AND contains(' ' || wording || ' ', ' ' || phrase || ' ')
    GROUP BY ALL
)
SELECT term_id, term, count(*) AS frequency, count(DISTINCT trial_id) AS trial_count
FROM items LEFT JOIN best USING (wording) LEFT JOIN condition_terms USING (term_id)
WHERE wording <> ''
GROUP BY ALL
