-- mart_mortality_by_condition: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT condition_name, count(*) AS admissions, CAST(sum(is_expired) AS BIGINT) AS deaths,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(is_expired)) * ((2 * abs(sum(is_expired)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 100 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 100 END AS avg_los
FROM (SELECT 'Cardiogenic Shock' AS condition_name, is_expired, los_days FROM m_fact WHERE cardiogenic_shock = 1 UNION ALL SELECT 'STEMI' AS condition_name, is_expired, los_days FROM m_fact WHERE stemi = 1 UNION ALL SELECT 'CKD' AS condition_name, is_expired, los_days FROM m_fact WHERE ckd = 1 UNION ALL SELECT 'Heart Failure' AS condition_name, is_expired, los_days FROM m_fact WHERE heart_failure = 1 UNION ALL SELECT 'Diabetes' AS condition_name, is_expired, los_days FROM m_fact WHERE diabetes = 1 UNION ALL SELECT 'Hypertension' AS condition_name, is_expired, los_days FROM m_fact WHERE hypertension = 1) GROUP BY condition_name ORDER BY mortality_pct DESC, condition_name
