-- Repositories whose earliest or first-seen state row differs from the default row.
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
cleaned AS (
    SELECT seq, full_name, language, pushed_at, stars,
           regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
    FROM valid
),
ref AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_name
                   ORDER BY pushed_at, language, stars, description, batch_id) AS rn FROM heads)
    WHERE rn = 1
),
other AS (
    SELECT 'earliest' AS policy, * FROM (SELECT *, row_number() OVER (PARTITION BY full_name
                   ORDER BY pushed_at, language, stars, description, seq) AS rn FROM cleaned)
    WHERE rn = 1
    UNION ALL
    SELECT 'first_seen' AS policy, * FROM (SELECT *, row_number() OVER (PARTITION BY full_name
                   ORDER BY seq) AS rn FROM cleaned)
    WHERE rn = 1
)
SELECT r.full_name, o.policy, r.language AS ref_language, r.pushed_at AS ref_pushed_at,
       r.stars AS ref_stars, o.language AS other_language, o.pushed_at AS other_pushed_at,
       o.stars AS other_stars
FROM ref r JOIN other o ON o.full_name = r.full_name
WHERE r.language <> o.language OR r.pushed_at <> o.pushed_at OR r.stars <> o.stars
   OR r.description <> o.description
