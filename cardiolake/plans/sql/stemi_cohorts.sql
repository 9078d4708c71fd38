-- stemi_cohorts: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT p.locality, p.age_group, count(*) AS stemi_cases, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los, CASE WHEN (count(f.ef) * 100) > 0 THEN CAST(sign(sum(CAST(round(f.ef * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(f.ef * 100) AS BIGINT))) * 10 + (count(f.ef) * 100)) // (2 * (count(f.ef) * 100))) AS DOUBLE) / 10 END AS avg_ef,
    count(*) FILTER (WHERE cardiogenic_shock) AS with_shock, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS mortality_pct
FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no WHERE f.stemi
GROUP BY p.locality, p.age_group ORDER BY mortality_pct DESC, p.locality NULLS LAST, p.age_group NULLS LAST
