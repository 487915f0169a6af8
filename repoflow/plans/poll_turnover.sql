-- Per feed and hour, how much each response's repositories differ from those of the response before.
WITH pages AS (
    SELECT poll_id, language, body, min(page_id) AS page_id, arg_min(requested_at, page_id) AS requested_at
    FROM search_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
    GROUP BY ALL
),
items AS (SELECT page_id, language, requested_at, unnest(json_extract(body, '$.items[*]')) AS item FROM pages),
names AS (
    SELECT page_id, language, requested_at, list(DISTINCT json_extract_string(item, '$.full_name')) AS names
    FROM items
    WHERE json_type(item, '$.full_name') = 'VARCHAR' AND json_extract_string(item, '$.full_name') <> ''
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(names) OVER (PARTITION BY language ORDER BY requested_at, page_id) AS previous FROM names
),
counted AS (
    SELECT date_trunc('hour', requested_at) AS hour_start, language, len(names) AS n, len(list_intersect(names, previous)) AS kept
    FROM compared WHERE previous IS NOT NULL
)
SELECT hour_start, language, count(*) AS responses, CAST(sum(n) AS BIGINT) AS repos, CAST(sum(n - kept) AS BIGINT) AS new_repos,
       count(*) FILTER (kept = 0) AS full_turnovers
FROM counted GROUP BY ALL
