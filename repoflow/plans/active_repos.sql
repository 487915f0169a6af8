-- Active repositories per batch and language.
WITH valid AS (
    SELECT * FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL
      AND pushed_at IS NOT NULL AND stars IS NOT NULL
),
recent AS (
    SELECT * FROM valid
    WHERE pushed_at >= TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds(batch_id * 60)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, full_name
                                     ORDER BY pushed_at, seq DESC) AS rn
        FROM recent)
    WHERE rn = 1
),
counts AS (
    SELECT batch_id, language, CAST(count(*) AS BIGINT) AS repo_count
    FROM kept GROUP BY batch_id, language
)
SELECT batch_id, language, repo_count FROM counts
