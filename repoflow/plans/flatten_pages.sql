-- Every item of every landed response, raw.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.items') = 'ARRAY' THEN 1 ELSE 0 END AS has_items
    FROM search_pages
),
items AS (
    SELECT p.page_id, p.poll_id, p.language, p.arrived_at, CAST(u.pos - 1 AS INTEGER) AS pos, u.item
    FROM pages p,
         LATERAL (SELECT unnest(json_extract(p.body, '$.items[*]')) AS item,
                         generate_subscripts(json_extract(p.body, '$.items[*]'), 1) AS pos) u
    WHERE p.has_items = 1
),
typed AS (
    SELECT page_id, poll_id, language, arrived_at, pos,
           CASE WHEN json_type(item, '$.full_name') = 'VARCHAR' THEN json_extract_string(item, '$.full_name') END AS full_name,
           CASE WHEN json_type(item, '$.pushed_at') = 'VARCHAR' THEN json_extract_string(item, '$.pushed_at') END AS pushed_at_text,
           CASE WHEN json_type(item, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(item, '$.stargazers_count') AS BIGINT) END AS stars,
           CASE WHEN json_type(item, '$.description') = 'VARCHAR' THEN json_extract_string(item, '$.description') END AS raw_description,
           CASE WHEN json_type(item, '$.language') = 'VARCHAR' THEN json_extract_string(item, '$.language') END AS item_language
    FROM items
),
checked AS (
    SELECT *, CASE WHEN full_name IS NULL OR full_name = '' THEN 'full_name'
                   WHEN pushed_at IS NULL THEN 'pushed_at'
                   WHEN stars IS NULL THEN 'stars' END AS reason
    FROM (SELECT *, CASE WHEN regexp_full_match(pushed_at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                         THEN try_strptime(pushed_at_text, '%Y-%m-%dT%H:%M:%SZ') END AS pushed_at
          FROM typed)
)
SELECT page_id, pos, language, full_name, pushed_at_text, stars AS stargazers_count,
       raw_description AS description, item_language
FROM typed
