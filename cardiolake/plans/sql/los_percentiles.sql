-- los_percentiles: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT CAST(round(CAST(quantile_cont(los_days, 0.25) AS DECIMAL(20,9)), 1) AS DOUBLE) AS p25_days, CAST(round(CAST(quantile_cont(los_days, 0.5) AS DECIMAL(20,9)), 1) AS DOUBLE) AS median_days, CAST(round(CAST(quantile_cont(los_days, 0.75) AS DECIMAL(20,9)), 1) AS DOUBLE) AS p75_days, CAST(round(CAST(quantile_cont(los_days, 0.9) AS DECIMAL(20,9)), 1) AS DOUBLE) AS p90_days,
    CAST(round(CAST(quantile_cont(los_days, 0.95) AS DECIMAL(20,9)), 1) AS DOUBLE) AS p95_days, max(los_days) AS max_days, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS mean_days FROM fact WHERE los_days > 0
