-- contingency: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT g.group_value, g.died, coalesce(c.count, 0) AS count,
    100.0 * sum(CASE WHEN g.died THEN coalesce(c.count, 0) ELSE 0 END) OVER (PARTITION BY g.group_value)
          / sum(coalesce(c.count, 0)) OVER (PARTITION BY g.group_value) AS group_rate
FROM (SELECT DISTINCT locality AS group_value, d AS died FROM cleaned, (VALUES (false), (true)) v(d) WHERE locality IS NOT NULL) g
LEFT JOIN (SELECT locality AS group_value, coalesce(outcome = 'Expired', false) AS died, count(*) AS count FROM cleaned WHERE locality IS NOT NULL GROUP BY 1, 2) c
  ON g.group_value = c.group_value AND g.died = c.died
