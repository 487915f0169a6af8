-- Per run, batches in its batch range without a complete batch-count post.
WITH spans AS (
    SELECT run_id, min(batch_id) AS lo, max(batch_id) AS hi
    FROM dashboard_posts WHERE batch_id IS NOT NULL GROUP BY run_id
),
batches AS (SELECT run_id, unnest(range(lo, hi + 1)) AS batch_id FROM spans),
arrays AS (
    SELECT run_id, batch_id, json_extract_string(body, '$[*]') AS items
    FROM dashboard_posts
    WHERE endpoint = '/updateBatchData' AND batch_id IS NOT NULL
      AND json_valid(body) AND json_type(body) = 'ARRAY'
),
valid AS (
    SELECT * FROM arrays
    WHERE json_array_length(items::JSON) = len(list_filter(items, lambda s: s IS NOT NULL))
      AND list_bool_and(list_transform(items, lambda s: coalesce(json_valid(s) AND json_type(s) = 'OBJECT'
              AND json_type(s, '$._1') = 'VARCHAR' AND json_type(s, '$._2') IN ('BIGINT', 'UBIGINT'), false)))
),
complete AS (
    SELECT DISTINCT run_id, batch_id FROM valid
    WHERE list_contains(list_transform(items, lambda s: json_extract_string(s, '$._1')), 'PYTHON')
      AND list_contains(list_transform(items, lambda s: json_extract_string(s, '$._1')), 'JAVA')
      AND list_contains(list_transform(items, lambda s: json_extract_string(s, '$._1')), 'CSHARP')
)
SELECT b.run_id, b.batch_id FROM batches b
WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.run_id = b.run_id AND c.batch_id = b.batch_id)
