-- Each run's final five-point trend rebuilt from its batch-count posts.
WITH parsing AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY received_at, post_id) AS n
    FROM dashboard_posts
    WHERE endpoint = '/updateBatchData' AND json_valid(body)
),
arrays AS (
    SELECT *, json_extract_string(body, '$[*]') AS items FROM parsing
    WHERE n > 1 AND json_type(body) = 'ARRAY'
),
valid AS (
    SELECT * FROM arrays
    WHERE json_array_length(items::JSON) = len(list_filter(items, lambda s: s IS NOT NULL))
      AND list_bool_and(list_transform(items, lambda s: coalesce(json_valid(s) AND json_type(s) = 'OBJECT'
              AND json_type(s, '$._1') = 'VARCHAR' AND json_type(s, '$._2') IN ('BIGINT', 'UBIGINT'), false)))
),
pairs AS (
    SELECT post_id, run_id, received_at, json_extract_string(item, '$._1') AS k,
           CAST(json_extract_string(item, '$._2') AS BIGINT) AS v, i
    FROM (SELECT post_id, run_id, received_at, unnest(items) AS item,
                 generate_subscripts(items, 1) AS i FROM valid)
),
last_pair AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id, k ORDER BY i DESC) AS r FROM pairs)
    WHERE r = 1
),
points AS (
    SELECT post_id, run_id, received_at,
           max(v) FILTER (WHERE k = 'PYTHON') AS py, max(v) FILTER (WHERE k = 'CSHARP') AS ch,
           max(v) FILTER (WHERE k = 'JAVA') AS ja
    FROM last_pair GROUP BY post_id, run_id, received_at
    HAVING py IS NOT NULL AND ch IS NOT NULL AND ja IS NOT NULL
),
last5 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                                ORDER BY received_at DESC, post_id DESC) AS back
                   FROM points)
    WHERE back <= 5
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY received_at, post_id) AS INTEGER) AS position,
       py, ch, ja, strftime(received_at, '%H:%M:%S') AS label
FROM last5
