-- measured_summary: expected result over the raw exports
SELECT count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean, median(v) AS median FROM (SELECT CASE WHEN regexp_full_match(trim(bnp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(bnp) AS DOUBLE) END AS v FROM admission_exports)
