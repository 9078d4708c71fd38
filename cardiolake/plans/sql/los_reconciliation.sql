-- los_reconciliation: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT count(*) AS total, count(*) FILTER (WHERE NOT coalesce(datediff('day', admission_date, discharge_date) = los_days, false)) AS mismatches,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE NOT coalesce(datediff('day', admission_date, discharge_date) = los_days, false))) * ((2 * abs(count(*) FILTER (WHERE NOT coalesce(datediff('day', admission_date, discharge_date) = los_days, false))) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mismatch_pct,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE NOT coalesce(datediff('day', admission_date, discharge_date) = los_days, false))) * ((2 * abs(count(*) FILTER (WHERE NOT coalesce(datediff('day', admission_date, discharge_date) = los_days, false))) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END > 5 AS above_threshold
FROM cleaned
