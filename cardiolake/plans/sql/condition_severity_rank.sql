-- condition_severity_rank: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT condition_name, admissions, deaths, CASE WHEN (admissions) > 0 THEN CAST(sign(deaths) * ((2 * abs(deaths) * 10000 + (admissions)) // (2 * (admissions))) AS DOUBLE) / 100 END AS mortality_pct,
    CAST(rank() OVER (ORDER BY CAST(deaths AS DECIMAL(38,19)) / admissions DESC) AS INTEGER) AS severity_rank
FROM (SELECT condition_name, count(*) AS admissions, CAST(sum(is_expired) AS BIGINT) AS deaths FROM (SELECT 'Cardiogenic Shock' AS condition_name, is_expired, los_days FROM m_fact WHERE cardiogenic_shock = 1 UNION ALL SELECT 'STEMI' AS condition_name, is_expired, los_days FROM m_fact WHERE stemi = 1 UNION ALL SELECT 'CKD' AS condition_name, is_expired, los_days FROM m_fact WHERE ckd = 1 UNION ALL SELECT 'Heart Failure' AS condition_name, is_expired, los_days FROM m_fact WHERE heart_failure = 1 UNION ALL SELECT 'Diabetes' AS condition_name, is_expired, los_days FROM m_fact WHERE diabetes = 1 UNION ALL SELECT 'Hypertension' AS condition_name, is_expired, los_days FROM m_fact WHERE hypertension = 1) GROUP BY condition_name)
ORDER BY severity_rank, condition_name
