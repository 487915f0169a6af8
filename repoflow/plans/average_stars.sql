-- Mean stars of the repositories in state per configured language.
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
)
SELECT c.language, CAST(avg(s.stars) AS DOUBLE) AS avg_stars
FROM (SELECT language FROM search_languages WHERE enabled) c
LEFT JOIN state s ON s.language = c.language
GROUP BY c.language
