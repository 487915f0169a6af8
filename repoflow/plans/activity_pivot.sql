-- Per-batch active counts as one column per configured language.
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
configured AS (SELECT language, short_code FROM search_languages WHERE enabled)
SELECT c.batch_id,
       TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds((c.batch_id + 1) * 60) AS batch_time,
       CAST(sum(CASE WHEN f.short_code = 'py' THEN c.repo_count ELSE 0 END) AS BIGINT) AS py,
       CAST(sum(CASE WHEN f.short_code = 'ja' THEN c.repo_count ELSE 0 END) AS BIGINT) AS ja,
       CAST(sum(CASE WHEN f.short_code = 'ch' THEN c.repo_count ELSE 0 END) AS BIGINT) AS ch
FROM counts c JOIN configured f ON f.language = c.language
GROUP BY c.batch_id
