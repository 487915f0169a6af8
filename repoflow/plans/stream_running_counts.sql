-- Final running totals of active counts per configured language.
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
)
SELECT c.language, CAST(count(k.full_name) AS BIGINT) AS running_active
FROM (SELECT language FROM search_languages WHERE enabled) c
LEFT JOIN kept k ON k.language = c.language
GROUP BY c.language
