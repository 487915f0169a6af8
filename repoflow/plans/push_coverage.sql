-- Per hour and language, pushes since the run began, those seen in time for the activity count, and the median delay.
WITH rows AS (
    SELECT *, pushed_at >= TIMESTAMPTZ '2026-03-02 06:00:00+00' + to_seconds(60 * batch_id) AS in_time
    FROM observations
    WHERE full_name IS NOT NULL AND language IS NOT NULL AND stars IS NOT NULL
      AND pushed_at >= TIMESTAMPTZ '2026-03-02 06:00:00+00'
),
pushes AS (
    SELECT full_name, pushed_at, arg_min(language, seq) AS language, arg_min(arrived_at, seq) AS seen, bool_or(in_time) AS in_time
    FROM rows GROUP BY full_name, pushed_at
)
SELECT date_trunc('hour', pushed_at) AS hour_start, language, count(*) AS pushes, count(*) FILTER (in_time) AS in_time,
       quantile_cont(CAST(epoch_us(seen) - epoch_us(pushed_at) AS DOUBLE), 0.5) / 1e6 AS median_delay_s
FROM pushes GROUP BY ALL
