-- numeric_summary: expected result over the raw exports
SELECT 'age' AS column_name, CAST(round(CAST(min(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS min, CAST(round(CAST(max(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS max, CASE WHEN (count(v) * 10000) > 0 THEN CAST(sign(sum(CAST(round(v * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(v * 10000) AS HUGEINT))) * 10 + (count(v) * 10000)) // (2 * (count(v) * 10000))) AS DOUBLE) / 10 END AS mean, CAST(round(CAST(median(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS median, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(age) AS DOUBLE) END AS v FROM admission_exports) UNION ALL SELECT 'los_days' AS column_name, CAST(round(CAST(min(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS min, CAST(round(CAST(max(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS max, CASE WHEN (count(v) * 10000) > 0 THEN CAST(sign(sum(CAST(round(v * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(v * 10000) AS HUGEINT))) * 10 + (count(v) * 10000)) // (2 * (count(v) * 10000))) AS DOUBLE) / 10 END AS mean, CAST(round(CAST(median(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS median, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END AS v FROM admission_exports) UNION ALL SELECT 'ef' AS column_name, CAST(round(CAST(min(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS min, CAST(round(CAST(max(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS max, CASE WHEN (count(v) * 10000) > 0 THEN CAST(sign(sum(CAST(round(v * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(v * 10000) AS HUGEINT))) * 10 + (count(v) * 10000)) // (2 * (count(v) * 10000))) AS DOUBLE) / 10 END AS mean, CAST(round(CAST(median(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS median, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT CASE WHEN regexp_full_match(trim(ef), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(ef) AS DOUBLE) END AS v FROM admission_exports) UNION ALL SELECT 'creatinine' AS column_name, CAST(round(CAST(min(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS min, CAST(round(CAST(max(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS max, CASE WHEN (count(v) * 10000) > 0 THEN CAST(sign(sum(CAST(round(v * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(v * 10000) AS HUGEINT))) * 10 + (count(v) * 10000)) // (2 * (count(v) * 10000))) AS DOUBLE) / 10 END AS mean, CAST(round(CAST(median(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS median, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT CASE WHEN regexp_full_match(trim(creatinine), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(creatinine) AS DOUBLE) END AS v FROM admission_exports) UNION ALL SELECT 'glucose' AS column_name, CAST(round(CAST(min(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS min, CAST(round(CAST(max(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS max, CASE WHEN (count(v) * 10000) > 0 THEN CAST(sign(sum(CAST(round(v * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(v * 10000) AS HUGEINT))) * 10 + (count(v) * 10000)) // (2 * (count(v) * 10000))) AS DOUBLE) / 10 END AS mean, CAST(round(CAST(median(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS median, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT CASE WHEN regexp_full_match(trim(glucose), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(glucose) AS DOUBLE) END AS v FROM admission_exports) UNION ALL SELECT 'hb' AS column_name, CAST(round(CAST(min(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS min, CAST(round(CAST(max(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS max, CASE WHEN (count(v) * 10000) > 0 THEN CAST(sign(sum(CAST(round(v * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(v * 10000) AS HUGEINT))) * 10 + (count(v) * 10000)) // (2 * (count(v) * 10000))) AS DOUBLE) / 10 END AS mean, CAST(round(CAST(median(v) AS DECIMAL(30,9)), 1) AS DOUBLE) AS median, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT CASE WHEN regexp_full_match(trim(hb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(hb) AS DOUBLE) END AS v FROM admission_exports)
