-- v_risk_summary: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT risk_category, count(*) AS patients, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct,
    CASE WHEN (count(ef) * 100) > 0 THEN CAST(sign(sum(CAST(round(ef * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(ef * 100) AS BIGINT))) * 10 + (count(ef) * 100)) // (2 * (count(ef) * 100))) AS DOUBLE) / 10 END AS avg_ef, count(*) FILTER (WHERE stemi) AS stemi_cases, count(*) FILTER (WHERE ckd AND hypertension) AS ckd_htn_patients FROM fact GROUP BY risk_category
