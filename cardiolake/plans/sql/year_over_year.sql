-- year_over_year: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT year, month_name, month_num, admissions, stemi_cases,
    lag(admissions) OVER (PARTITION BY month_num ORDER BY year) AS prev_year_count,
    admissions - lag(admissions) OVER (PARTITION BY month_num ORDER BY year) AS yoy_change
FROM (SELECT d.year, d.month_name, d.month_num, count(*) AS admissions, count(*) FILTER (WHERE stemi) AS stemi_cases
      FROM fact f JOIN dates d ON f.admission_date = d.date_id GROUP BY d.year, d.month_name, d.month_num)
ORDER BY year, month_num
