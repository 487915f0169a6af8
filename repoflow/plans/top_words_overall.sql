-- Ten most frequent words over the state rows of all configured languages.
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
words AS (SELECT unnest(string_split(description, ' ')) AS word FROM state
          WHERE language IN (SELECT language FROM search_languages WHERE enabled)),
freq AS (SELECT word, CAST(count(*) AS BIGINT) AS frequency
         FROM words WHERE word <> '' GROUP BY word)
SELECT rank, word, frequency FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INTEGER) AS rank FROM freq)
WHERE rank <= 10
