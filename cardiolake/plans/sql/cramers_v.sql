-- cramers_v: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'locality' AS grouping,
       CASE WHEN least(r, 2) > 1 THEN sqrt(stat / ((SELECT count(*) FROM cleaned) * (least(r, 2) - 1))) END AS v
FROM (SELECT max(r) AS r,
             CASE WHEN min(e) > 0 THEN sum(pow(greatest(abs(count - e) - CASE WHEN r = 2 THEN 0.5 ELSE 0.0 END, 0.0), 2) / e) END AS stat
      FROM (SELECT count, r, CAST(sum(count) OVER (PARTITION BY group_value) AS DOUBLE) * sum(count) OVER (PARTITION BY died)
                             / sum(count) OVER () AS e
            FROM (SELECT g.group_value, g.died, coalesce(c.count, 0) AS count,
                         (SELECT count(DISTINCT locality) FROM cleaned WHERE locality IS NOT NULL) AS r
                  FROM (SELECT DISTINCT locality AS group_value, d AS died
                        FROM cleaned, (VALUES (false), (true)) v(d) WHERE locality IS NOT NULL) g
                  LEFT JOIN (SELECT locality AS group_value, coalesce(outcome = 'Expired', false) AS died, count(*) AS count
                             FROM cleaned WHERE locality IS NOT NULL GROUP BY 1, 2) c
                  ON g.group_value = c.group_value AND g.died = c.died)))
