-- The last five batches reporting every configured language, the first report dropped.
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
configured AS (SELECT language, short_code FROM search_languages WHERE enabled),
reported AS (SELECT DISTINCT batch_id FROM counts),
accepted AS (
    SELECT r.batch_id FROM reported r
    WHERE r.batch_id > (SELECT min(batch_id) FROM reported)
      AND (SELECT count(*) FROM configured c
           WHERE EXISTS (SELECT 1 FROM counts k WHERE k.batch_id = r.batch_id
                                                  AND k.language = c.language))
          = (SELECT count(*) FROM configured)
),
last5 AS (SELECT batch_id FROM accepted ORDER BY batch_id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY l.batch_id) AS INTEGER) AS position, l.batch_id,
       strftime(TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds((l.batch_id + 1) * 60), '%H:%M:%S') AS label,
       (SELECT repo_count FROM counts k WHERE k.batch_id = l.batch_id AND k.language = 'PYTHON') AS py,
       (SELECT repo_count FROM counts k WHERE k.batch_id = l.batch_id AND k.language = 'JAVA') AS ja,
       (SELECT repo_count FROM counts k WHERE k.batch_id = l.batch_id AND k.language = 'CSHARP') AS ch
FROM last5 l
