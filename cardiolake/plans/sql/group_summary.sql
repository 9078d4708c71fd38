-- group_summary: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT outcome, count(*) AS n, CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mean,
    CAST(round(CAST(median(los_days) AS DECIMAL(30,9)), 0) AS DOUBLE) AS median,
    CASE WHEN count(*) >= 2 THEN round(stddev_samp(los_days), 2) END AS sd,
    CAST(round(CAST(quantile_cont(los_days, 0.9) AS DECIMAL(30,9)), 0) AS DOUBLE) AS p90
FROM cleaned WHERE outcome IS NOT NULL AND los_days IS NOT NULL GROUP BY outcome ORDER BY outcome
