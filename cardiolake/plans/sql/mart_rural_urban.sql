-- mart_rural_urban: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT p.locality, count(*) AS admissions, CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(is_expired)) * ((2 * abs(sum(is_expired)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(is_dama)) * ((2 * abs(sum(is_dama)) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS dama_pct, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 100 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 100 END AS avg_los,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE admission_type = 'Emergency')) * ((2 * abs(count(*) FILTER (WHERE admission_type = 'Emergency')) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS emergency_rate_pct
FROM m_fact f JOIN m_patient p ON f.mrd_no = p.mrd_no GROUP BY p.locality ORDER BY p.locality NULLS FIRST
