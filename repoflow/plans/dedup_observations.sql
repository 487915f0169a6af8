-- The observation table with redelivered copies removed.
SELECT DISTINCT seq, batch_id, arrived_at, language, full_name, pushed_at, stars, description
FROM observations
