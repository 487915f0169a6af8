-- One state row per repository: its smallest (pushed_at, language, stars, description) row.
WITH valid AS (
    SELECT seq, full_name, language, pushed_at, stars,
           regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
    FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL
      AND pushed_at IS NOT NULL AND stars IS NOT NULL
)
SELECT full_name, language, pushed_at, stars, description, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name
                                 ORDER BY pushed_at, language, stars, description, seq) AS rn
    FROM valid)
WHERE rn = 1
