-- Valid observations, one per seq, as wire lines.
SELECT DISTINCT seq,
       language || chr(9) || ':' || full_name || chr(9) || ':' || strftime(pushed_at, '%Y-%m-%d %H:%M:%S')
       || chr(9) || ':' || CAST(stars AS VARCHAR) || chr(9) || ':'
       || regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS line
FROM observations
WHERE full_name IS NOT NULL AND language IS NOT NULL AND pushed_at IS NOT NULL AND stars IS NOT NULL
