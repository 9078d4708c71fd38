-- dq_range_rules: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'los_positive' AS rule, count(*) FILTER (WHERE los_days < 1) = 0 AS passed, CAST(count(*) FILTER (WHERE los_days < 1) AS VARCHAR) AS observed, '0' AS expected FROM cleaned UNION ALL SELECT 'age_range' AS rule, count(*) FILTER (WHERE NOT coalesce(age BETWEEN 1 AND 115, false)) = 0 AS passed, CAST(count(*) FILTER (WHERE NOT coalesce(age BETWEEN 1 AND 115, false)) AS VARCHAR) AS observed, '0' AS expected FROM cleaned UNION ALL SELECT 'ef_range' AS rule, count(*) FILTER (WHERE NOT coalesce(ef BETWEEN 5 AND 85, true)) = 0 AS passed, CAST(count(*) FILTER (WHERE NOT coalesce(ef BETWEEN 5 AND 85, true)) AS VARCHAR) AS observed, '0' AS expected FROM cleaned UNION ALL SELECT 'score_range' AS rule, count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 6, false)) = 0 AS passed, CAST(count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 6, false)) AS VARCHAR) AS observed, '0' AS expected FROM cleaned
