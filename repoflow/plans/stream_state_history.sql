-- Every version of each repository's state row, with the batches between which it held.
WITH heads AS (
    SELECT batch_id, full_name, arg_min({'pushed_at': pushed_at, 'language': language, 'stars': stars,
               'description': regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g')}, seq) AS head
    FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL AND pushed_at IS NOT NULL AND stars IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *, min(head) OVER (PARTITION BY full_name ORDER BY batch_id) AS s FROM heads
),
versions AS (SELECT full_name, s, min(batch_id) AS from_batch FROM running GROUP BY ALL)
SELECT full_name, from_batch, lead(from_batch) OVER (PARTITION BY full_name ORDER BY from_batch) AS until_batch,
       s.language, s.pushed_at, s.stars, s.description
FROM versions
