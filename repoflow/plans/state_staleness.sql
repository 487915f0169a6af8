-- Repositories whose latest valid row differs from the kept state row.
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
state AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY full_name
                                     ORDER BY pushed_at, language, stars, description, batch_id) AS rn
        FROM heads)
    WHERE rn = 1
),
latest AS (
    SELECT full_name, pushed_at, stars,
           regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
    FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY seq DESC) AS rn FROM valid)
    WHERE rn = 1
)
SELECT s.full_name, s.pushed_at AS state_pushed_at, l.pushed_at AS latest_pushed_at,
       s.stars AS state_stars, l.stars AS latest_stars,
       s.description <> l.description AS description_changed
FROM state s JOIN latest l ON l.full_name = s.full_name
WHERE s.pushed_at <> l.pushed_at OR s.stars <> l.stars OR s.description <> l.description
