-- dq_domain_rules: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'outcome_domain' AS rule, count(*) FILTER (WHERE outcome IS NOT NULL AND outcome NOT IN ('Discharged', 'Expired', 'DAMA')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(outcome) FILTER (WHERE outcome IS NOT NULL))), ', '), '') AS observed, 'DAMA, Discharged, Expired' AS expected FROM cleaned UNION ALL SELECT 'route_domain' AS rule, count(*) FILTER (WHERE admission_type IS NOT NULL AND admission_type NOT IN ('Emergency', 'OPD')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(admission_type) FILTER (WHERE admission_type IS NOT NULL))), ', '), '') AS observed, 'Emergency, OPD' AS expected FROM cleaned UNION ALL SELECT 'locality_domain' AS rule, count(*) FILTER (WHERE locality IS NOT NULL AND locality NOT IN ('Rural', 'Urban')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(locality) FILTER (WHERE locality IS NOT NULL))), ', '), '') AS observed, 'Rural, Urban' AS expected FROM cleaned UNION ALL SELECT 'tier_domain' AS rule, count(*) FILTER (WHERE risk_category IS NOT NULL AND risk_category NOT IN ('Low Risk', 'Moderate Risk', 'High Risk', 'Critical Risk')) = 0 AS passed, coalesce(array_to_string(list_sort(list_distinct(list(risk_category) FILTER (WHERE risk_category IS NOT NULL))), ', '), '') AS observed, 'Critical Risk, High Risk, Low Risk, Moderate Risk' AS expected FROM cleaned
