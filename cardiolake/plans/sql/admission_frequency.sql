-- admission_frequency: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT n AS admissions, count(*) AS patients FROM (SELECT mrd_no, count(*) AS n FROM cleaned WHERE mrd_no IS NOT NULL GROUP BY mrd_no) GROUP BY n ORDER BY n LIMIT 10
