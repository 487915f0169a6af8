-- Per configured language, the ten repositories that gained the most stars between their first and latest row.
WITH repos AS (
    SELECT full_name, arg_max(language, seq) AS language, arg_max(stars, seq) AS stars,
           arg_max(stars, seq) - arg_min(stars, seq) AS gained
    FROM observations WHERE pushed_at IS NOT NULL AND stars IS NOT NULL GROUP BY full_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY gained DESC, full_name) AS rank FROM repos
    WHERE gained > 0 AND language IN (SELECT language FROM search_languages WHERE enabled)
)
SELECT language, CAST(rank AS INTEGER) AS rank, full_name, gained, stars FROM ranked WHERE rank <= 10
