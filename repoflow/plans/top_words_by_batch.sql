-- Top ten words per configured language of the state as of each batch.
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
batches AS (SELECT unnest(range(0, (SELECT max(batch_id) FROM observations) + 1)) AS b),
as_of AS (
    SELECT * FROM (
        SELECT bt.b, h.*, row_number() OVER (PARTITION BY bt.b, h.full_name
                   ORDER BY h.pushed_at, h.language, h.stars, h.description, h.batch_id) AS rk
        FROM batches bt JOIN heads h ON h.batch_id <= bt.b)
    WHERE rk = 1
),
configured AS (SELECT language FROM search_languages WHERE enabled),
words AS (SELECT b, language, unnest(string_split(description, ' ')) AS word FROM as_of
          WHERE language IN (SELECT language FROM configured)),
freq AS (SELECT b, language, word, CAST(count(*) AS BIGINT) AS frequency
         FROM words WHERE word <> '' GROUP BY b, language, word)
SELECT b AS batch_id, language, rank, word, frequency FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY b, language
                                      ORDER BY frequency DESC, word) AS INTEGER) AS rank
    FROM freq)
WHERE rank <= 10
