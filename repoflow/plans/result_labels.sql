-- Dashboard labels: 'Display: count' per configured language and 'word, count' per top word.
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
configured AS (SELECT language, display_name FROM search_languages WHERE enabled),
words AS (SELECT language, unnest(string_split(description, ' ')) AS word FROM state
          WHERE language IN (SELECT language FROM configured)),
freq AS (SELECT language, word, CAST(count(*) AS BIGINT) AS frequency
         FROM words WHERE word <> '' GROUP BY language, word),
ranked AS (
    SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY language
                                  ORDER BY frequency DESC, word) AS INTEGER) AS rank FROM freq)
    WHERE rank <= 10
)
SELECT c.language, 'repos' AS kind, 0 AS rank,
       c.display_name || ': ' || CAST(count(s.full_name) AS VARCHAR) AS label
FROM configured c LEFT JOIN state s ON s.language = c.language
GROUP BY c.language, c.display_name
UNION ALL
SELECT language, 'word', rank, word || ', ' || CAST(frequency AS VARCHAR) FROM ranked
