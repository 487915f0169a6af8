-- First batch at which every configured language has a state row with a word.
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
configured AS (SELECT language FROM search_languages WHERE enabled),
ready AS (
    SELECT bt.b FROM batches bt
    WHERE NOT EXISTS (
        SELECT 1 FROM configured c
        WHERE NOT EXISTS (SELECT 1 FROM as_of s
                          WHERE s.b = bt.b AND s.language = c.language
                            AND replace(s.description, ' ', '') <> ''))
)
SELECT CAST(min(b) AS BIGINT) AS first_ready_batch FROM ready
