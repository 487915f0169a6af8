-- Per hour of arrival, the repositories returned by any feed and those returned by two or more.
SELECT hour_start, count(*) AS repos, count(*) FILTER (feeds > 1) AS shared_repos
FROM (SELECT date_trunc('hour', arrived_at) AS hour_start, full_name, count(DISTINCT language) AS feeds
      FROM observations GROUP BY ALL)
GROUP BY hour_start
