-- Every wire line split on TAB ':' into fields and typed values.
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
)
SELECT line_no, n_fields, f1, f2, f3, f4, f5, pushed_at, stars FROM decoded
