-- Repositories entering state per batch and language, with running totals per language.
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
first_heads AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY batch_id) AS rk
                   FROM heads) WHERE rk = 1
),
entering AS (SELECT batch_id, language, CAST(count(*) AS BIGINT) AS new_repos
             FROM first_heads GROUP BY batch_id, language)
SELECT batch_id, language, new_repos,
       CAST(sum(new_repos) OVER (PARTITION BY language ORDER BY batch_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_repos
FROM entering
