-- Every repository id in the landed responses with its last name, former names and last known fields.
WITH pages AS (
    SELECT page_id, requested_at, body FROM search_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
),
items AS (
    SELECT (requested_at, page_id, CAST(e.key AS BIGINT)) AS place, requested_at, e.value AS item
    FROM pages, json_each(body, '$.items') AS e
),
typed AS (
    SELECT place, requested_at,
           CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(item->>'$.id' AS BIGINT) END AS repo_id,
           CASE WHEN json_type(item, '$.full_name') = 'VARCHAR' THEN item->>'$.full_name' END AS full_name,
           CASE WHEN json_type(item, '$.language') = 'VARCHAR' THEN item->>'$.language' END AS language,
           CASE WHEN json_type(item, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
                THEN CAST(item->>'$.stargazers_count' AS BIGINT) END AS stars,
           CASE WHEN json_type(item, '$.forks_count') IN ('BIGINT', 'UBIGINT')
                THEN CAST(item->>'$.forks_count' AS BIGINT) END AS forks,
           CASE WHEN json_type(item, '$.open_issues_count') IN ('BIGINT', 'UBIGINT')
                THEN CAST(item->>'$.open_issues_count' AS BIGINT) END AS open_issues,
           CASE WHEN json_type(item, '$.fork') = 'BOOLEAN' THEN CAST(item->>'$.fork' AS BOOLEAN) END AS is_fork
    FROM items
),
found AS (
    SELECT repo_id, arg_max(full_name, place) AS full_name, list(DISTINCT full_name) AS names,
           arg_max(language, place) FILTER (language IS NOT NULL) AS language, arg_max(stars, place) FILTER (stars IS NOT NULL) AS stars,
           arg_max(forks, place) FILTER (forks IS NOT NULL) AS forks,
           arg_max(open_issues, place) FILTER (open_issues IS NOT NULL) AS open_issues,
           arg_max(is_fork, place) FILTER (is_fork IS NOT NULL) AS is_fork,
           min(requested_at) AS first_seen, max(requested_at) AS last_seen
    FROM typed WHERE repo_id IS NOT NULL AND full_name <> '' GROUP BY repo_id
)
SELECT repo_id, full_name, list_sort(list_filter(names, lambda name: name <> full_name)) AS former_names,
       language, stars, forks, open_issues, is_fork, first_seen, last_seen
FROM found
