-- The plain-text run report: time range, count and mean stars per language, top words.
WITH valid AS (
    SELECT * FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL
      AND pushed_at IS NOT NULL AND stars IS NOT NULL
),
heads AS (
    SELECT batch_id, full_name, seq, language, pushed_at, stars,
           regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, full_name ORDER BY seq) AS rn
          FROM valid)
    WHERE rn = 1
),
state AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY full_name
                                     ORDER BY pushed_at, language, stars, description, batch_id) AS rn
        FROM heads)
    WHERE rn = 1
),
configured AS (
    SELECT language, display_name,
           CASE language WHEN 'PYTHON' THEN 0 WHEN 'JAVA' THEN 1 WHEN 'CSHARP' THEN 2 ELSE 3 END AS o
    FROM search_languages WHERE enabled
),
ordered AS (SELECT *, row_number() OVER (ORDER BY o, language) - 1 AS i FROM configured),
words AS (SELECT language, unnest(string_split(description, ' ')) AS word FROM state
          WHERE language IN (SELECT language FROM configured)),
freq AS (SELECT language, word, CAST(count(*) AS BIGINT) AS frequency
         FROM words WHERE word <> '' GROUP BY language, word),
ranked AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY language
                                  ORDER BY frequency DESC, word) AS rank FROM freq)
    WHERE rank <= 10
),
summary AS (
    SELECT c.language, c.display_name, c.i, count(s.full_name) AS n, avg(s.stars) AS a
    FROM ordered c LEFT JOIN state s ON s.language = c.language
    GROUP BY c.language, c.display_name, c.i
)
SELECT CAST(1 AS INTEGER) AS line_no,
       CAST(epoch(TIMESTAMPTZ '2026-03-02 06:00:00+00') AS BIGINT) || ':' ||
       CAST(epoch(TIMESTAMPTZ '2026-03-02 06:00:00+00') + 60 * ((SELECT max(batch_id) FROM observations) + 1) AS BIGINT) AS line
UNION ALL
SELECT CAST(2 + i AS INTEGER), display_name || ':' || CAST(n AS VARCHAR) || ':' ||
       coalesce(printf('%.1f', round(CAST(a AS DECIMAL(38, 10)), 1)), '')
FROM summary
UNION ALL
SELECT CAST(2 + (SELECT count(*) FROM configured) + c.i AS INTEGER),
       c.display_name || ':' || coalesce((SELECT string_agg('(' || word || ',' || frequency || ')', ',' ORDER BY rank)
                                          FROM ranked r WHERE r.language = c.language), '')
FROM ordered c
