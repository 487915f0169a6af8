-- Saved state upserted with this run's batch heads; the saved row wins exact ties.
WITH valid AS (
    SELECT * FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL
      AND pushed_at IS NOT NULL AND stars IS NOT NULL
),
heads AS (
    SELECT batch_id, full_name, seq, language, pushed_at, stars,
           regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, full_name ORDER BY seq) AS rn
          FROM valid)
    WHERE rn = 1
),
candidates AS (
    SELECT full_name, language, pushed_at, stars,
           regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description,
           0 AS from_run, updated_batch AS batch_id
    FROM state_checkpoint
    UNION ALL
    SELECT full_name, language, pushed_at, stars, description, 1 AS from_run, batch_id FROM heads
)
SELECT full_name, language, pushed_at, stars, description, batch_id AS updated_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name
              ORDER BY pushed_at, language, stars, description, from_run, batch_id) AS rn
    FROM candidates)
WHERE rn = 1
