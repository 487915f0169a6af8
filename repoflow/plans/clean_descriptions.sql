-- Every observation's description reduced to ASCII letters and spaces, one row per seq.
SELECT DISTINCT seq, full_name,
       regexp_replace(coalesce(description, ''), '[^A-Za-z ]', '', 'g') AS description
FROM observations
