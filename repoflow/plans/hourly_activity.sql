-- Distinct repositories pushed to within each hour of arrival, per language.
WITH valid AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL
      AND pushed_at IS NOT NULL AND stars IS NOT NULL
)
SELECT hour_start, language, CAST(count(DISTINCT full_name) AS BIGINT) AS repo_count
FROM valid WHERE pushed_at >= hour_start
GROUP BY hour_start, language
