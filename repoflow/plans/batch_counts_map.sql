-- Batch-count posts whose body is a JSON array of well-formed pairs, decoded to a map.
WITH arrays AS (
    SELECT post_id, run_id, batch_id, received_at, json_extract_string(body, '$[*]') AS items
    FROM dashboard_posts
    WHERE endpoint = '/updateBatchData' AND json_valid(body) AND json_type(body) = 'ARRAY'
),
valid AS (
    SELECT * FROM arrays
    WHERE json_array_length(items::JSON) = len(list_filter(items, lambda s: s IS NOT NULL))
      AND coalesce(list_bool_and(list_transform(items, lambda s: coalesce(json_valid(s) AND json_type(s) = 'OBJECT'
              AND json_type(s, '$._1') = 'VARCHAR' AND json_type(s, '$._2') IN ('BIGINT', 'UBIGINT'), false))), true)
),
pairs AS (
    SELECT post_id, json_extract_string(item, '$._1') AS k,
           CAST(json_extract_string(item, '$._2') AS BIGINT) AS v, i
    FROM (SELECT post_id, unnest(items) AS item, generate_subscripts(items, 1) AS i FROM valid)
),
last_pair AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id, k ORDER BY i DESC) AS r FROM pairs)
    WHERE r = 1
)
SELECT v.post_id, v.run_id, v.batch_id, v.received_at,
       coalesce((SELECT map_from_entries(list(struct_pack(k := p.k, v := p.v) ORDER BY p.k))
                 FROM last_pair p WHERE p.post_id = v.post_id), MAP {}) AS counts
FROM valid v
