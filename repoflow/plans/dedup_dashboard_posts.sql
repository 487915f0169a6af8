-- One post per run, endpoint and batch: the first received, with the number of copies.
SELECT run_id, endpoint, batch_id, post_id, received_at, n_copies FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, endpoint, batch_id
                                 ORDER BY received_at, post_id) AS rn,
           CAST(count(*) OVER (PARTITION BY run_id, endpoint, batch_id) AS BIGINT) AS n_copies
    FROM dashboard_posts WHERE batch_id IS NOT NULL)
WHERE rn = 1
