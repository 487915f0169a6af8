-- The latest received parsing result per run and endpoint.
SELECT run_id, endpoint, post_id, batch_id, received_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, endpoint
                                 ORDER BY received_at DESC, post_id DESC) AS rn
    FROM dashboard_posts WHERE json_valid(body))
WHERE rn = 1
