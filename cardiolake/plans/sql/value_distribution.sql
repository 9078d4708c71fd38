-- value_distribution: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT * FROM (SELECT 'outcome' AS column_name, CAST(outcome AS VARCHAR) AS value, count(*) AS count, CASE WHEN (sum(count(*)) OVER ()) > 0 THEN CAST(sign(count(*)) * ((2 * abs(count(*)) * 10000 + (sum(count(*)) OVER ())) // (2 * (sum(count(*)) OVER ()))) AS DOUBLE) / 100 END AS share_pct FROM cleaned WHERE outcome IS NOT NULL GROUP BY outcome) UNION ALL SELECT * FROM (SELECT 'locality' AS column_name, CAST(locality AS VARCHAR) AS value, count(*) AS count, CASE WHEN (sum(count(*)) OVER ()) > 0 THEN CAST(sign(count(*)) * ((2 * abs(count(*)) * 1000 + (sum(count(*)) OVER ())) // (2 * (sum(count(*)) OVER ()))) AS DOUBLE) / 10 END AS share_pct FROM cleaned WHERE locality IS NOT NULL GROUP BY locality) UNION ALL SELECT * FROM (SELECT 'admission_type' AS column_name, CAST(admission_type AS VARCHAR) AS value, count(*) AS count, CASE WHEN (sum(count(*)) OVER ()) > 0 THEN CAST(sign(count(*)) * ((2 * abs(count(*)) * 1000 + (sum(count(*)) OVER ())) // (2 * (sum(count(*)) OVER ()))) AS DOUBLE) / 10 END AS share_pct FROM cleaned WHERE admission_type IS NOT NULL GROUP BY admission_type) UNION ALL SELECT * FROM (SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value, count(*) AS count, CASE WHEN (sum(count(*)) OVER ()) > 0 THEN CAST(sign(count(*)) * ((2 * abs(count(*)) * 1000 + (sum(count(*)) OVER ())) // (2 * (sum(count(*)) OVER ()))) AS DOUBLE) / 10 END AS share_pct FROM cleaned WHERE gender IS NOT NULL GROUP BY gender)
