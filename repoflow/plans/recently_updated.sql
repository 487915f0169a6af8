-- Per configured language, the 50 repositories with the latest push (latest row per repository).
WITH latest AS (
    SELECT full_name, language, pushed_at, stars FROM (
        SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY seq DESC) AS rn
        FROM observations
        WHERE full_name IS NOT NULL AND language IS NOT NULL
          AND pushed_at IS NOT NULL AND stars IS NOT NULL)
    WHERE rn = 1 AND language IN (SELECT language FROM search_languages WHERE enabled)
)
SELECT language, rank, full_name, pushed_at, stars FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY language
                                      ORDER BY pushed_at DESC, full_name) AS INTEGER) AS rank
    FROM latest)
WHERE rank <= 50
