-- Repositories and mean stars per configured language, straight from wire lines.
WITH split AS (
    SELECT line_no, arrived_at, value, string_split(value, chr(9) || ':') AS parts FROM feed_lines
),
decoded AS (
    SELECT line_no, arrived_at, value, CAST(len(parts) AS INTEGER) AS n_fields,
           parts[1] AS f1, parts[2] AS f2, parts[3] AS f3, parts[4] AS f4, parts[5] AS f5,
           CASE WHEN regexp_full_match(parts[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(parts[3] || '+00', '%Y-%m-%d %H:%M:%S%z') END AS pushed_at,
           CASE WHEN regexp_full_match(parts[4], '-?[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS stars
    FROM split
),
checked AS (
    SELECT *, CASE WHEN n_fields <> 5 THEN 'fields'
                   WHEN f1 = '' OR f2 = '' THEN 'key'
                   WHEN pushed_at IS NULL THEN 'pushed_at'
                   WHEN stars IS NULL THEN 'stars' END AS reason
    FROM decoded
),
heads AS (
    SELECT f2 AS full_name, CAST(floor(date_diff('second', TIMESTAMPTZ '2026-03-02 06:00:00+00', arrived_at::TIMESTAMPTZ) / 60) AS BIGINT) AS batch_id,
           arg_min({'pushed_at': pushed_at, 'language': f1, 'stars': stars}, line_no) AS head
    FROM checked WHERE reason IS NULL GROUP BY ALL
),
state AS (SELECT full_name, min(head) AS s FROM heads GROUP BY full_name),
enabled AS (SELECT DISTINCT language FROM search_languages WHERE enabled)
SELECT e.language, count(s.full_name) AS repo_count, avg(s.s.stars) AS avg_stars
FROM enabled e LEFT JOIN state s ON s.s.language = e.language GROUP BY e.language
