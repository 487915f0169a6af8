-- Per batch, repositories with an observation whose cleaned description differs from the one before.
WITH rows AS (
    SELECT DISTINCT seq, batch_id, full_name, regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
    FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL AND pushed_at IS NOT NULL AND stars IS NOT NULL
),
compared AS (SELECT *, lag(description) OVER (PARTITION BY full_name ORDER BY seq) AS previous FROM rows)
SELECT batch_id, full_name, count(*) AS changes, arg_max(description, seq) AS description
FROM compared WHERE description <> previous GROUP BY batch_id, full_name
