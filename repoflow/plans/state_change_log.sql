-- Per batch, repositories whose state row was inserted or replaced (state as of each batch
-- compared with the state as of the batch before).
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
batches AS (SELECT unnest(range(0, (SELECT max(batch_id) FROM observations) + 1)) AS b),
as_of AS (
    SELECT * FROM (
        SELECT bt.b, h.*, row_number() OVER (PARTITION BY bt.b, h.full_name
                   ORDER BY h.pushed_at, h.language, h.stars, h.description, h.batch_id) AS rk
        FROM batches bt JOIN heads h ON h.batch_id <= bt.b)
    WHERE rk = 1
),
configured AS (SELECT language FROM search_languages WHERE enabled)
SELECT n.b AS batch_id, n.full_name,
       CASE WHEN o.full_name IS NULL THEN 'insert' ELSE 'replace' END AS change,
       n.language, n.pushed_at, n.stars,
       o.language AS old_language, o.pushed_at AS old_pushed_at, o.stars AS old_stars
FROM as_of n LEFT JOIN as_of o ON o.full_name = n.full_name AND o.b = n.b - 1
WHERE o.full_name IS NULL
   OR (n.pushed_at, n.language, n.stars, n.description)
      IS DISTINCT FROM (o.pushed_at, o.language, o.stars, o.description)
