-- Redelivery in the observation stream (by seq) and in landed responses (by poll, feed, body).
SELECT 'observations' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT seq FROM observations)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT seq FROM observations)) AS BIGINT) AS repeated
FROM observations
UNION ALL
SELECT 'search_pages', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT poll_id, language, body FROM search_pages)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT poll_id, language, body FROM search_pages)) AS BIGINT)
FROM search_pages
