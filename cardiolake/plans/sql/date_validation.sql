-- date_validation: expected result over the raw exports
SELECT 'doa' AS column_name, count(*) FILTER (WHERE a IS NULL) AS failures, min(a) AS min_date, max(a) AS max_date FROM (SELECT CASE WHEN regexp_full_match(trim(doa), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(doa), '/', 3) AS INT), CAST(split_part(trim(doa), '/', 2) AS INT), CAST(split_part(trim(doa), '/', 1) AS INT)) AS DATE) END AS a, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(dod), '/', 3) AS INT), CAST(split_part(trim(dod), '/', 2) AS INT), CAST(split_part(trim(dod), '/', 1) AS INT)) AS DATE) END AS b, CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END AS stay FROM admission_exports) AS s
UNION ALL SELECT 'dod', count(*) FILTER (WHERE b IS NULL), min(b), max(b) FROM (SELECT CASE WHEN regexp_full_match(trim(doa), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(doa), '/', 3) AS INT), CAST(split_part(trim(doa), '/', 2) AS INT), CAST(split_part(trim(doa), '/', 1) AS INT)) AS DATE) END AS a, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(dod), '/', 3) AS INT), CAST(split_part(trim(dod), '/', 2) AS INT), CAST(split_part(trim(dod), '/', 1) AS INT)) AS DATE) END AS b, CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END AS stay FROM admission_exports) AS s
UNION ALL SELECT 'both', count(*) FILTER (WHERE b < a), NULL, NULL FROM (SELECT CASE WHEN regexp_full_match(trim(doa), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(doa), '/', 3) AS INT), CAST(split_part(trim(doa), '/', 2) AS INT), CAST(split_part(trim(doa), '/', 1) AS INT)) AS DATE) END AS a, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(dod), '/', 3) AS INT), CAST(split_part(trim(dod), '/', 2) AS INT), CAST(split_part(trim(dod), '/', 1) AS INT)) AS DATE) END AS b, CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END AS stay FROM admission_exports) AS s
UNION ALL SELECT 'los_mismatch', count(*) FILTER (WHERE NOT coalesce(CAST(datediff('day', a, b) AS DOUBLE) = stay, false)), NULL, NULL FROM (SELECT CASE WHEN regexp_full_match(trim(doa), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(doa), '/', 3) AS INT), CAST(split_part(trim(doa), '/', 2) AS INT), CAST(split_part(trim(doa), '/', 1) AS INT)) AS DATE) END AS a, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(trim(dod), '/', 3) AS INT), CAST(split_part(trim(dod), '/', 2) AS INT), CAST(split_part(trim(dod), '/', 1) AS INT)) AS DATE) END AS b, CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END AS stay FROM admission_exports) AS s
