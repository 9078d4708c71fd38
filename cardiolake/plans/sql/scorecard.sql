-- scorecard: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT count(*) AS total_admissions, count(DISTINCT mrd_no) AS unique_patients, count(*) FILTER (WHERE outcome = 'Expired') AS total_deaths,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct, count(*) FILTER (WHERE outcome = 'DAMA') AS dama_count, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los_days,
    CASE WHEN (count(icu_days)) > 0 THEN CAST(sign(sum(icu_days)) * ((2 * abs(sum(icu_days)) * 10 + (count(icu_days))) // (2 * (count(icu_days)))) AS DOUBLE) / 10 END AS avg_icu_days, count(*) FILTER (WHERE stemi) AS stemi_cases, count(*) FILTER (WHERE heart_failure) AS heart_failure_cases,
    count(*) FILTER (WHERE cardiogenic_shock) AS shock_cases FROM fact
