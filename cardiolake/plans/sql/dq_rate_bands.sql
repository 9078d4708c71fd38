-- dq_rate_bands: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'mortality_band' AS rule, coalesce(100.0 * (count(*) FILTER (WHERE outcome = 'Expired')) / nullif(count(*), 0) BETWEEN 6.5 AND 7.5, false) AS passed, printf('%.4f', 100.0 * (count(*) FILTER (WHERE outcome = 'Expired')) / nullif(count(*), 0)) AS observed, '6.5-7.5' AS expected FROM cleaned
UNION ALL SELECT 'emergency_band' AS rule, coalesce(100.0 * (count(*) FILTER (WHERE admission_type = 'Emergency')) / nullif(count(*), 0) BETWEEN 68.0 AND 71.0, false) AS passed, printf('%.4f', 100.0 * (count(*) FILTER (WHERE admission_type = 'Emergency')) / nullif(count(*), 0)) AS observed, '68-71' AS expected FROM cleaned
UNION ALL SELECT 'shock_mortality_band' AS rule, coalesce(coalesce(100.0 * (count(*) FILTER (WHERE cardiogenic_shock = 1 AND outcome = 'Expired')) / nullif(count(*) FILTER (WHERE cardiogenic_shock = 1), 0), 0.0) BETWEEN 45.0 AND 50.0, false) AS passed, printf('%.4f', coalesce(100.0 * (count(*) FILTER (WHERE cardiogenic_shock = 1 AND outcome = 'Expired')) / nullif(count(*) FILTER (WHERE cardiogenic_shock = 1), 0), 0.0)) AS observed, '45-50' AS expected FROM cleaned
