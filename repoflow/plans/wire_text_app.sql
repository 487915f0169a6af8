-- Results after every 60 s batch, straight from wire lines: repositories, mean stars and top words of the state
-- as of the batch, and the repositories active in it.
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
numbered AS (
    SELECT *, CAST(floor(date_diff('second', TIMESTAMPTZ '2026-03-02 06:00:00+00', arrived_at::TIMESTAMPTZ) / 60) AS BIGINT) AS batch_id
    FROM checked
),
heads AS (
    SELECT f2 AS full_name, batch_id,
           arg_min({'pushed_at': pushed_at, 'language': f1, 'stars': stars, 'description': f5}, line_no) AS head
    FROM numbered WHERE reason IS NULL GROUP BY ALL
),
grid AS (
    SELECT batch_id, language FROM (SELECT DISTINCT batch_id FROM numbered),
                                   (SELECT DISTINCT language FROM search_languages WHERE enabled)
),
state AS (
    SELECT b.batch_id, h.full_name, min(h.head) AS s
    FROM (SELECT DISTINCT batch_id FROM numbered) b JOIN heads h ON h.batch_id <= b.batch_id GROUP BY ALL
),
summary AS (
    SELECT batch_id, s.language AS language, count(*) AS repo_count, avg(s.stars) AS avg_stars FROM state GROUP BY ALL
),
words AS (
    SELECT batch_id, language, word, count(*) AS n
    FROM (SELECT batch_id, s.language AS language, unnest(string_split(s.description, ' ')) AS word FROM state)
    WHERE word <> '' GROUP BY ALL
),
ranked AS (
    SELECT batch_id, language, list(word ORDER BY n DESC, word) AS words, list(n ORDER BY n DESC, word) AS frequencies
    FROM (SELECT * FROM words
          QUALIFY row_number() OVER (PARTITION BY batch_id, language ORDER BY n DESC, word) <= 10)
    GROUP BY ALL
),
active AS (
    SELECT batch_id, language, count(*) AS n
    FROM (SELECT batch_id, f1 AS language FROM numbered
          WHERE reason IS NULL AND pushed_at >= TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds(60 * batch_id)
          QUALIFY row_number() OVER (PARTITION BY batch_id, f2 ORDER BY pushed_at, line_no DESC) = 1)
    GROUP BY ALL
)
SELECT batch_id, language, coalesce(repo_count, 0) AS repo_count, avg_stars, coalesce(words, []) AS words,
       coalesce(frequencies, []) AS frequencies, coalesce(active.n, 0) AS active_repos
FROM grid LEFT JOIN summary USING (batch_id, language) LEFT JOIN ranked USING (batch_id, language)
LEFT JOIN active USING (batch_id, language)
