SELECT trial_id, duration, ((duration + 6) // 12)::DOUBLE AS years
FROM typed_rows
WHERE duration IS NOT NULL
