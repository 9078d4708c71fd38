-- null_sentinels: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'hb' AS lab, count(*) FILTER (WHERE upper(trim(hb)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE hb IS NULL) AS nulls_before, count(*) FILTER (WHERE hb IS NOT NULL AND upper(trim(hb)) <> 'EMPTY' AND NOT regexp_full_match(trim(hb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(hb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'tlc' AS lab, count(*) FILTER (WHERE upper(trim(tlc)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE tlc IS NULL) AS nulls_before, count(*) FILTER (WHERE tlc IS NOT NULL AND upper(trim(tlc)) <> 'EMPTY' AND NOT regexp_full_match(trim(tlc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(tlc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'platelets' AS lab, count(*) FILTER (WHERE upper(trim(platelets)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE platelets IS NULL) AS nulls_before, count(*) FILTER (WHERE platelets IS NOT NULL AND upper(trim(platelets)) <> 'EMPTY' AND NOT regexp_full_match(trim(platelets), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(platelets), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'glucose' AS lab, count(*) FILTER (WHERE upper(trim(glucose)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE glucose IS NULL) AS nulls_before, count(*) FILTER (WHERE glucose IS NOT NULL AND upper(trim(glucose)) <> 'EMPTY' AND NOT regexp_full_match(trim(glucose), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(glucose), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'urea' AS lab, count(*) FILTER (WHERE upper(trim(urea)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE urea IS NULL) AS nulls_before, count(*) FILTER (WHERE urea IS NOT NULL AND upper(trim(urea)) <> 'EMPTY' AND NOT regexp_full_match(trim(urea), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(urea), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'creatinine' AS lab, count(*) FILTER (WHERE upper(trim(creatinine)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE creatinine IS NULL) AS nulls_before, count(*) FILTER (WHERE creatinine IS NOT NULL AND upper(trim(creatinine)) <> 'EMPTY' AND NOT regexp_full_match(trim(creatinine), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(creatinine), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'bnp' AS lab, count(*) FILTER (WHERE upper(trim(bnp)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE bnp IS NULL) AS nulls_before, count(*) FILTER (WHERE bnp IS NOT NULL AND upper(trim(bnp)) <> 'EMPTY' AND NOT regexp_full_match(trim(bnp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(bnp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept UNION ALL SELECT 'ef' AS lab, count(*) FILTER (WHERE upper(trim(ef)) = 'EMPTY') AS sentinels, count(*) FILTER (WHERE ef IS NULL) AS nulls_before, count(*) FILTER (WHERE ef IS NOT NULL AND upper(trim(ef)) <> 'EMPTY' AND NOT regexp_full_match(trim(ef), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS junk, count(*) FILTER (WHERE regexp_full_match(trim(ef), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS numeric FROM kept
