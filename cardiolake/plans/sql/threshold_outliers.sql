-- threshold_outliers: expected result over the raw exports and the cleaned admissions
SELECT column_name, outliers, examples FROM (
    SELECT column_name,
           count(*) FILTER (WHERE coalesce(v < lo OR v > hi, false)) AS outliers,
           coalesce(list(v ORDER BY k ASC NULLS LAST, source_file, source_line) FILTER (WHERE v > hi), [])[1:3] AS examples
    FROM (SELECT 'age' AS column_name, TRY_CAST(trim(sno) AS BIGINT) AS k, source_file, source_line, CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(age) AS DOUBLE) END AS v, 15::DOUBLE AS lo, 100::DOUBLE AS hi FROM admission_exports UNION ALL SELECT 'los_days' AS column_name, TRY_CAST(trim(sno) AS BIGINT) AS k, source_file, source_line, CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END AS v, NULL::DOUBLE AS lo, 60::DOUBLE AS hi FROM admission_exports UNION ALL SELECT 'ef' AS column_name, TRY_CAST(trim(sno) AS BIGINT) AS k, source_file, source_line, CASE WHEN regexp_full_match(trim(ef), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(ef) AS DOUBLE) END AS v, 5::DOUBLE AS lo, 85::DOUBLE AS hi FROM admission_exports UNION ALL SELECT 'creatinine' AS column_name, TRY_CAST(trim(sno) AS BIGINT) AS k, source_file, source_line, CASE WHEN regexp_full_match(trim(creatinine), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(creatinine) AS DOUBLE) END AS v, NULL::DOUBLE AS lo, 15::DOUBLE AS hi FROM admission_exports UNION ALL SELECT 'glucose' AS column_name, TRY_CAST(trim(sno) AS BIGINT) AS k, source_file, source_line, CASE WHEN regexp_full_match(trim(glucose), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(glucose) AS DOUBLE) END AS v, NULL::DOUBLE AS lo, 1000::DOUBLE AS hi FROM admission_exports UNION ALL SELECT 'hb' AS column_name, TRY_CAST(trim(sno) AS BIGINT) AS k, source_file, source_line, CASE WHEN regexp_full_match(trim(hb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(hb) AS DOUBLE) END AS v, 2::DOUBLE AS lo, 20::DOUBLE AS hi FROM admission_exports) GROUP BY column_name)
WHERE outliers > 0 ORDER BY column_name
