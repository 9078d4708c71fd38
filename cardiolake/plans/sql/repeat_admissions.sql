-- repeat_admissions: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT count(*) AS patients, count(*) FILTER (WHERE n >= 2) AS repeat_patients, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_records,
    CASE WHEN (count(*)) > 0 THEN CAST(sign(sum(n)) * ((2 * abs(sum(n)) * 100 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mean_per_patient, max(n) AS max_per_patient FROM (SELECT mrd_no, count(*) AS n FROM cleaned WHERE mrd_no IS NOT NULL GROUP BY mrd_no)
