-- severity_adjusted_mortality: expected result over the cleaned admissions (see cleaned_admissions.sql)
, ill AS (SELECT locality, outcome = 'Expired' AND outcome IS NOT NULL AS died,
                 avg(CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY age_group, admission_type, risk_category, cardiogenic_shock) AS expected
          FROM cleaned)
SELECT locality, count(*) AS admissions, count(*) FILTER (WHERE died) AS deaths, sum(expected) AS expected_deaths,
       CASE WHEN sum(expected) > 0 THEN count(*) FILTER (WHERE died) / sum(expected) END AS ratio,
       CASE WHEN sum(expected) > 0 THEN count(*) FILTER (WHERE died) / sum(expected) * 100 * (SELECT count(*) FILTER (WHERE died) / count(*) FROM ill) END AS adjusted_pct
FROM ill GROUP BY locality
