-- survival_analysis: expected result over the cleaned admissions (see cleaned_admissions.sql)
, days AS (SELECT risk_category, los_days AS day, count(*) FILTER (WHERE outcome = 'Expired') AS deaths,
                  count(*) FILTER (WHERE outcome <> 'Expired') AS left_alive
           FROM cleaned WHERE outcome IS NOT NULL AND los_days >= 1 GROUP BY 1, 2),
risk AS (SELECT *, CAST(sum(deaths + left_alive) OVER (PARTITION BY risk_category ORDER BY day DESC) AS BIGINT) AS at_risk FROM days)
SELECT risk_category, day, at_risk, deaths, left_alive,
       product(1 - deaths / at_risk) OVER (PARTITION BY risk_category ORDER BY day) AS survival FROM risk
