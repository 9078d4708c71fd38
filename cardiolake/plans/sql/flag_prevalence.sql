-- flag_prevalence: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'smoking' AS flag, CAST(coalesce(sum(smoking), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(smoking), 0)) * ((2 * abs(coalesce(sum(smoking), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'alcohol' AS flag, CAST(coalesce(sum(alcohol), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(alcohol), 0)) * ((2 * abs(coalesce(sum(alcohol), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'diabetes' AS flag, CAST(coalesce(sum(diabetes), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(diabetes), 0)) * ((2 * abs(coalesce(sum(diabetes), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'hypertension' AS flag, CAST(coalesce(sum(hypertension), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(hypertension), 0)) * ((2 * abs(coalesce(sum(hypertension), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'cad' AS flag, CAST(coalesce(sum(cad), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(cad), 0)) * ((2 * abs(coalesce(sum(cad), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'prior_cmp' AS flag, CAST(coalesce(sum(prior_cmp), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(prior_cmp), 0)) * ((2 * abs(coalesce(sum(prior_cmp), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'ckd' AS flag, CAST(coalesce(sum(ckd), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(ckd), 0)) * ((2 * abs(coalesce(sum(ckd), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'stemi' AS flag, CAST(coalesce(sum(stemi), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(stemi), 0)) * ((2 * abs(coalesce(sum(stemi), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'heart_failure' AS flag, CAST(coalesce(sum(heart_failure), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(heart_failure), 0)) * ((2 * abs(coalesce(sum(heart_failure), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'cardiogenic_shock' AS flag, CAST(coalesce(sum(cardiogenic_shock), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(cardiogenic_shock), 0)) * ((2 * abs(coalesce(sum(cardiogenic_shock), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned UNION ALL SELECT 'aki' AS flag, CAST(coalesce(sum(aki), 0) AS BIGINT) AS cases, CASE WHEN (count(*)) > 0 THEN CAST(sign(coalesce(sum(aki), 0)) * ((2 * abs(coalesce(sum(aki), 0)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS pct FROM cleaned
