WITH RECURSIVE covers(covering_id, term_id) AS (
    SELECT term_id, term_id FROM condition_terms
    UNION
    SELECT covering_id, l.term_id
    FROM covers c JOIN term_links l ON l.broader_id = c.term_id
    WHERE l.term_id IN (SELECT term_id FROM condition_terms)
), tags AS (
    SELECT DISTINCT term_id, trial_id
    FROM (SELECT term_id, unnest(list_append(synonyms, term)) AS name FROM condition_terms)
    JOIN listed_conditions ON condition = lower(name)
)
SELECT t.term_id, t.term, count(DISTINCT c.term_id) - 1 AS narrower_terms,
    count(DISTINCT trial_id) FILTER (c.term_id = t.term_id) AS direct_trials,
    count(DISTINCT trial_id) AS total_trials
FROM condition_terms t
JOIN covers c ON c.covering_id = t.term_id
LEFT JOIN tags ON tags.term_id = c.term_id
GROUP BY ALL
