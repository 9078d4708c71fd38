-- quality_suite: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'row_count' AS rule, count(*) = 15757 AS passed, CAST(count(*) AS VARCHAR) AS observed, '15757' AS expected FROM cleaned
UNION ALL SELECT 'patient_count', count(DISTINCT mrd_no) = 12244, CAST(count(DISTINCT mrd_no) AS VARCHAR), '12244' FROM cleaned
UNION ALL SELECT 'death_count', count(*) FILTER (WHERE outcome = 'Expired') = 1105, CAST(count(*) FILTER (WHERE outcome = 'Expired') AS VARCHAR), '1105' FROM cleaned
UNION ALL SELECT 'outcome_domain' AS rule, count(*) FILTER (WHERE outcome IS NOT NULL AND outcome NOT IN ('Discharged', 'Expired', 'DAMA')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(outcome) FILTER (WHERE outcome IS NOT NULL))), ', '), '') AS observed, 'DAMA, Discharged, Expired' AS expected FROM cleaned UNION ALL SELECT 'route_domain' AS rule, count(*) FILTER (WHERE admission_type IS NOT NULL AND admission_type NOT IN ('Emergency', 'OPD')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(admission_type) FILTER (WHERE admission_type IS NOT NULL))), ', '), '') AS observed, 'Emergency, OPD' AS expected FROM cleaned UNION ALL SELECT 'locality_domain' AS rule, count(*) FILTER (WHERE locality IS NOT NULL AND locality NOT IN ('Rural', 'Urban')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(locality) FILTER (WHERE locality IS NOT NULL))), ', '), '') AS observed, 'Rural, Urban' AS expected FROM cleaned UNION ALL SELECT 'tier_domain' AS rule, count(*) FILTER (WHERE risk_category IS NOT NULL AND risk_category NOT IN ('Low Risk', 'Moderate Risk', 'High Risk', 'Critical Risk')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(risk_category) FILTER (WHERE risk_category IS NOT NULL))), ', '), '') AS observed, 'Critical Risk, High Risk, Low Risk, Moderate Risk' AS expected FROM cleaned
UNION ALL SELECT 'los_positive' AS rule, count(*) FILTER (WHERE los_days < 1) = 0 AS passed, CAST(count(*) FILTER (WHERE los_days < 1) AS VARCHAR) AS observed, '0' AS expected FROM cleaned UNION ALL SELECT 'age_range' AS rule, count(*) FILTER (WHERE NOT coalesce(age BETWEEN 1 AND 115, false)) = 0 AS passed, CAST(count(*) FILTER (WHERE NOT coalesce(age BETWEEN 1 AND 115, false)) AS VARCHAR) AS observed, '0' AS expected FROM cleaned UNION ALL SELECT 'ef_range' AS rule, count(*) FILTER (WHERE NOT coalesce(ef BETWEEN 5 AND 85, true)) = 0 AS passed, CAST(count(*) FILTER (WHERE NOT coalesce(ef BETWEEN 5 AND 85, true)) AS VARCHAR) AS observed, '0' AS expected FROM cleaned UNION ALL SELECT 'score_range' AS rule, count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 6, false)) = 0 AS passed, CAST(count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 6, false)) AS VARCHAR) AS observed, '0' AS expected FROM cleaned
UNION ALL SELECT 'unique_grain' AS rule, count(*) - count(DISTINCT sno) - max(CASE WHEN sno IS NULL THEN 1 ELSE 0 END) = 0 AS passed, CAST(count(*) - count(DISTINCT sno) - max(CASE WHEN sno IS NULL THEN 1 ELSE 0 END) AS VARCHAR) AS observed, '0' AS expected FROM cleaned
UNION ALL SELECT 'mortality_band' AS rule, coalesce(100.0 * (count(*) FILTER (WHERE outcome = 'Expired')) / nullif(count(*), 0) BETWEEN 6.5 AND 7.5, false) AS passed, printf('%.4f', 100.0 * (count(*) FILTER (WHERE outcome = 'Expired')) / nullif(count(*), 0)) AS observed, '6.5-7.5' AS expected FROM cleaned
UNION ALL SELECT 'emergency_band' AS rule, coalesce(100.0 * (count(*) FILTER (WHERE admission_type = 'Emergency')) / nullif(count(*), 0) BETWEEN 68.0 AND 71.0, false) AS passed, printf('%.4f', 100.0 * (count(*) FILTER (WHERE admission_type = 'Emergency')) / nullif(count(*), 0)) AS observed, '68-71' AS expected FROM cleaned
UNION ALL SELECT 'shock_mortality_band' AS rule, coalesce(coalesce(100.0 * (count(*) FILTER (WHERE cardiogenic_shock = 1 AND outcome = 'Expired')) / nullif(count(*) FILTER (WHERE cardiogenic_shock = 1), 0), 0.0) BETWEEN 45.0 AND 50.0, false) AS passed, printf('%.4f', coalesce(100.0 * (count(*) FILTER (WHERE cardiogenic_shock = 1 AND outcome = 'Expired')) / nullif(count(*) FILTER (WHERE cardiogenic_shock = 1), 0), 0.0)) AS observed, '45-50' AS expected FROM cleaned
