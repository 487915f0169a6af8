-- Repositories returned by two or more feeds, with the language of their state row.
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
multi AS (
    SELECT full_name, list_sort(list(DISTINCT language)) AS languages,
           CAST(count(DISTINCT seq) AS BIGINT) AS n_rows
    FROM valid GROUP BY full_name HAVING count(DISTINCT language) >= 2
)
SELECT m.full_name, m.languages, m.n_rows, s.language AS state_language
FROM multi m LEFT JOIN state s ON s.full_name = m.full_name
