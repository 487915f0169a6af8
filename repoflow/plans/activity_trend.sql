-- Five-point activity trend as of each batch per configured language, zero-filled.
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
grid AS (
    SELECT b.batch_id, l.language
    FROM configured l,
         (SELECT unnest(range(0, (SELECT max(batch_id) FROM observations) + 1)) AS batch_id) b
),
filled AS (
    SELECT g.batch_id, g.language, coalesce(c.repo_count, 0) AS repo_count,
           strftime(TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds((g.batch_id + 1) * 60), '%H:%M:%S') AS label
    FROM grid g LEFT JOIN counts c ON c.batch_id = g.batch_id AND c.language = g.language
)
SELECT batch_id, language,
       list(repo_count) OVER w AS points,
       list(label) OVER w AS labels
FROM filled
WINDOW w AS (PARTITION BY language ORDER BY batch_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
