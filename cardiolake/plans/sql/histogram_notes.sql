-- histogram_notes: expected result over the cleaned admissions (see cleaned_admissions.sql)
SELECT CASE WHEN count(age) > 0 THEN CAST(sign(sum(age)) * ((2 * abs(sum(age)) * 10 + count(age)) // (2 * count(age))) AS DOUBLE) / 10 END AS age_mean,
       median(age) AS age_median,
       count(*) FILTER (WHERE los_days > 30) AS excluded_stays,
       max(los_days) FILTER (WHERE los_days > 30) AS excluded_max
FROM cleaned
