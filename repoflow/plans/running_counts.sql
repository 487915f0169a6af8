-- Running totals of active counts per configured language over batches 0..max.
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
),
grid AS (
    SELECT b.batch_id, l.language
    FROM (SELECT language FROM search_languages WHERE enabled) l,
         (SELECT unnest(range(0, (SELECT max(batch_id) FROM observations) + 1)) AS batch_id) b
)
SELECT g.batch_id, g.language,
       CAST(sum(coalesce(c.repo_count, 0)) OVER (PARTITION BY g.language ORDER BY g.batch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_active
FROM grid g LEFT JOIN counts c ON c.batch_id = g.batch_id AND c.language = g.language
