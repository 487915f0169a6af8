-- Received snapshot documents decoded to one row per post and language present.
WITH snapshots AS (
    SELECT * FROM dashboard_posts
    WHERE endpoint = '/updateData' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT post_id, run_id, batch_id, 'PYTHON' AS language,
       CASE WHEN json_type(body, '$.i_python.total_python_repos[0]') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.i_python.total_python_repos[0]') AS BIGINT) END AS repo_count,
       CASE WHEN json_type(body, '$.iii_python.avg_python_stargazer[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.iii_python.avg_python_stargazer[0]') AS DOUBLE) END AS avg_stars,
       CASE WHEN json_type(body, '$.iv_python.python_words') = 'ARRAY'
            THEN json_extract_string(body, '$.iv_python.python_words[*]') END AS words,
       CASE WHEN json_type(body, '$.iv_python.frequency') = 'ARRAY'
            THEN CAST(json_extract_string(body, '$.iv_python.frequency[*]') AS BIGINT[]) END AS frequencies
FROM snapshots
WHERE json_exists(body, '$.i_python') OR json_exists(body, '$.iii_python') OR json_exists(body, '$.iv_python')
UNION ALL
SELECT post_id, run_id, batch_id, 'JAVA' AS language,
       CASE WHEN json_type(body, '$.i_java.total_java_repos[0]') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.i_java.total_java_repos[0]') AS BIGINT) END AS repo_count,
       CASE WHEN json_type(body, '$.iii_java.avg_java_stargazer[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.iii_java.avg_java_stargazer[0]') AS DOUBLE) END AS avg_stars,
       CASE WHEN json_type(body, '$.iv_java.java_words') = 'ARRAY'
            THEN json_extract_string(body, '$.iv_java.java_words[*]') END AS words,
       CASE WHEN json_type(body, '$.iv_java.frequency') = 'ARRAY'
            THEN CAST(json_extract_string(body, '$.iv_java.frequency[*]') AS BIGINT[]) END AS frequencies
FROM snapshots
WHERE json_exists(body, '$.i_java') OR json_exists(body, '$.iii_java') OR json_exists(body, '$.iv_java')
UNION ALL
SELECT post_id, run_id, batch_id, 'CSHARP' AS language,
       CASE WHEN json_type(body, '$.i_csharp.total_csharp_repos[0]') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.i_csharp.total_csharp_repos[0]') AS BIGINT) END AS repo_count,
       CASE WHEN json_type(body, '$.iii_csharp.avg_csharp_stargazer[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.iii_csharp.avg_csharp_stargazer[0]') AS DOUBLE) END AS avg_stars,
       CASE WHEN json_type(body, '$.iv_csharp.csharp_words') = 'ARRAY'
            THEN json_extract_string(body, '$.iv_csharp.csharp_words[*]') END AS words,
       CASE WHEN json_type(body, '$.iv_csharp.frequency') = 'ARRAY'
            THEN CAST(json_extract_string(body, '$.iv_csharp.frequency[*]') AS BIGINT[]) END AS frequencies
FROM snapshots
WHERE json_exists(body, '$.i_csharp') OR json_exists(body, '$.iii_csharp') OR json_exists(body, '$.iv_csharp')
