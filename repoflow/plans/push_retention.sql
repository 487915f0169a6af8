-- Per hour of first push and language, the repositories pushed to again after so many hours.
WITH rows AS (
    SELECT full_name, language, pushed_at, seq, date_trunc('hour', pushed_at) AS hour FROM observations
    WHERE stars IS NOT NULL AND pushed_at >= TIMESTAMPTZ '2026-03-02 06:00:00+00'
),
repos AS (
    SELECT full_name, min(hour) AS first_hour, arg_min(language, (pushed_at, seq)) AS language FROM rows GROUP BY full_name
),
sizes AS (SELECT first_hour, language, count(*) AS group_repos FROM repos GROUP BY ALL)
SELECT first_hour, language, CAST(date_diff('hour', first_hour, hour) AS INTEGER) AS hours_later,
       count(DISTINCT full_name) AS repos, group_repos
FROM repos JOIN (SELECT DISTINCT full_name, hour FROM rows) USING (full_name) JOIN sizes USING (first_hour, language)
GROUP BY ALL
