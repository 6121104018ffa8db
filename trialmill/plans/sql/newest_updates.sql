-- The update that counts for each trial.
SELECT DISTINCT ON (trial_id) * FROM typed_updates ORDER BY posted_at DESC, update_id DESC
