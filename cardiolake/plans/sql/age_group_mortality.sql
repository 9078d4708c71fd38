-- age_group_mortality: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT p.age_group, count(*) AS patients, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los, count(*) FILTER (WHERE outcome = 'Expired') AS deaths,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct, CASE WHEN (count(f.ef) * 100) > 0 THEN CAST(sign(sum(CAST(round(f.ef * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(f.ef * 100) AS BIGINT))) * 10 + (count(f.ef) * 100)) // (2 * (count(f.ef) * 100))) AS DOUBLE) / 10 END AS avg_ef
FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no GROUP BY p.age_group ORDER BY mortality_pct DESC, p.age_group NULLS LAST
