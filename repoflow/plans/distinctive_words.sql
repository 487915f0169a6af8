-- Words that most set the repositories of a configured language apart from the others', by log-likelihood ratio.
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
words AS (
    SELECT DISTINCT full_name, language, unnest(string_split(description, ' ')) AS word FROM state
    WHERE language IN (SELECT language FROM search_languages WHERE enabled)
),
counts AS (SELECT language, word, count(*) AS a FROM words WHERE word <> '' GROUP BY ALL),
sums AS (
    SELECT *, sum(a) OVER (PARTITION BY word) AS both_, sum(a) OVER (PARTITION BY language) AS own, sum(a) OVER () AS total
    FROM counts
),
expected AS (
    SELECT *, both_ - a AS b, own * both_ / total AS e, (total - own) * both_ / total AS f FROM sums
),
scored AS (
    SELECT *, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS score FROM expected WHERE a > e
)
SELECT language, CAST(row_number() OVER w AS INTEGER) AS rank, word, CAST(a AS BIGINT) AS repos,
       CAST(b AS BIGINT) AS other_repos, score
FROM scored
WINDOW w AS (PARTITION BY language ORDER BY score DESC, word)
QUALIFY row_number() OVER w <= 10
