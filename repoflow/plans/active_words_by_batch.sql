-- Per batch, top ten words per configured language among the batch's kept active rows.
WITH valid AS (
    SELECT * FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL
      AND pushed_at IS NOT NULL AND stars IS NOT NULL
),
recent AS (
    SELECT * FROM valid
    WHERE pushed_at >= TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds(batch_id * 60)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, full_name
                                     ORDER BY pushed_at, seq DESC) AS rn
        FROM recent)
    WHERE rn = 1
),
counts AS (
    SELECT batch_id, language, CAST(count(*) AS BIGINT) AS repo_count
    FROM kept GROUP BY batch_id, language
),
configured AS (SELECT language, short_code FROM search_languages WHERE enabled),
words AS (
    SELECT batch_id, language,
           unnest(string_split(regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g'), ' ')) AS word
    FROM kept WHERE language IN (SELECT language FROM configured)
),
freq AS (SELECT batch_id, language, word, CAST(count(*) AS BIGINT) AS frequency
         FROM words WHERE word <> '' GROUP BY batch_id, language, word)
SELECT batch_id, language, rank, word, frequency FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_id, language
                                      ORDER BY frequency DESC, word) AS INTEGER) AS rank
    FROM freq)
WHERE rank <= 10
