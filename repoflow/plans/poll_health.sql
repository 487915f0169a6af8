-- Search polling per feed and hour of request.
WITH pages AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.items') = 'ARRAY'
                THEN json_array_length(body, '$.items') END AS n_items,
           row_number() OVER (PARTITION BY poll_id, language, body ORDER BY page_id) AS copy_no
    FROM search_pages
)
SELECT hour_start, language, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE n_items > 0) AS BIGINT) AS with_items,
       CAST(count(*) FILTER (WHERE n_items = 0) AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE n_items IS NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE http_status = 403) AS BIGINT) AS rate_limited,
       CAST(count(*) FILTER (WHERE copy_no > 1) AS BIGINT) AS relanded
FROM pages GROUP BY hour_start, language
