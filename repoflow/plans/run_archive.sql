-- Every run's final counts, means and top words per language, and its total activity, from the posts received last for each batch.
WITH snapshots AS (
    SELECT run_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
           arg_max(body, (batch_id, received_at, post_id)) AS body
    FROM dashboard_posts
    WHERE batch_id IS NOT NULL AND endpoint = '/updateData' AND json_valid(body) AND json_type(body) = 'OBJECT'
    GROUP BY run_id
),
languages AS (SELECT unnest(['PYTHON', 'JAVA', 'CSHARP']) AS language),
results AS (
    SELECT *, '$.i_' || lower(language) || '.total_' || lower(language) || '_repos[0]' AS count_path,
           '$.iii_' || lower(language) || '.avg_' || lower(language) || '_stargazer[0]' AS mean_path,
           '$.iv_' || lower(language) AS words_path
    FROM snapshots CROSS JOIN languages
),
elements AS (
    SELECT post_id, run_id, batch_id, received_at, e.key AS place, json_type(e.value) AS type,
           CASE WHEN json_type(e.value) = 'VARCHAR' AND json_valid(json_extract_string(e.value, '$'))
                THEN json_extract_string(e.value, '$') END AS pair
    FROM dashboard_posts, json_each(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body ELSE '[]' END) AS e
    WHERE batch_id IS NOT NULL AND endpoint = '/updateBatchData'
),
malformed AS (
    SELECT DISTINCT post_id FROM elements
    WHERE pair IS NULL OR coalesce(json_type(pair, '$._1'), '') <> 'VARCHAR'
       OR coalesce(json_type(pair, '$._2'), '') NOT IN ('BIGINT', 'UBIGINT')
),
used AS (
    SELECT run_id, batch_id, arg_max(post_id, (received_at, post_id)) AS post_id
    FROM dashboard_posts
    WHERE batch_id IS NOT NULL AND endpoint = '/updateBatchData' AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND post_id NOT IN (SELECT post_id FROM malformed)
    GROUP BY ALL
),
counts AS (
    SELECT run_id, batch_id, json_extract_string(pair, '$._1') AS language,
           arg_max(CAST(json_extract_string(pair, '$._2') AS BIGINT), CAST(place AS BIGINT)) AS n
    FROM (SELECT DISTINCT * FROM elements) SEMI JOIN used USING (run_id, batch_id, post_id)
    GROUP BY ALL
),
active AS (SELECT run_id, language, sum(n) AS n FROM counts GROUP BY ALL)
SELECT r.run_id, r.language, first_batch, last_batch,
       CAST(json_extract_string(body, count_path) AS BIGINT) AS repo_count,
       CAST(json_extract_string(body, mean_path) AS DOUBLE) AS avg_stars,
       CASE WHEN json_type(body, words_path || '.' || lower(r.language) || '_words') = 'ARRAY'
            THEN CAST(json_extract(body, words_path || '.' || lower(r.language) || '_words') AS VARCHAR[]) END AS words,
       CASE WHEN json_type(body, words_path || '.frequency') = 'ARRAY'
            THEN CAST(json_extract(body, words_path || '.frequency') AS BIGINT[]) END AS frequencies,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_total
FROM results r LEFT JOIN active a USING (run_id, language)
