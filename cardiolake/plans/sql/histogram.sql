-- histogram: expected result over the raw exports and the cleaned admissions
SELECT e.series, CAST(e.bin AS INTEGER) AS bin, e.lo + (e.bin - 1) * e.w AS bin_low,
       CASE WHEN e.bin = e.nb THEN e.hi ELSE e.lo + e.bin * e.w END AS bin_high, coalesce(c.count, 0) AS count
FROM (SELECT series, lo, hi, w, nb, unnest(range(1, nb + 1)) AS bin
      FROM (SELECT series, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / any_value(bins) AS w,
                   CASE WHEN max(v) = min(v) THEN 1 ELSE any_value(bins) END AS nb
            FROM (SELECT 'age' AS series, CAST(age AS DOUBLE) AS v, 20 AS bins FROM cleaned WHERE age IS NOT NULL UNION ALL SELECT 'ef' AS series, CAST(ef AS DOUBLE) AS v, 20 AS bins FROM cleaned WHERE ef IS NOT NULL UNION ALL SELECT 'los_days' AS series, CAST(los_days AS DOUBLE) AS v, 30 AS bins FROM cleaned WHERE los_days IS NOT NULL AND los_days <= 30) GROUP BY series)) e
LEFT JOIN (SELECT series, b AS bin, count(*) AS count FROM (
               SELECT x.series, CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((x.v - r.lo) / ((r.hi - r.lo) / x.bins)) AS INTEGER) + 1, x.bins) END AS b
               FROM (SELECT 'age' AS series, CAST(age AS DOUBLE) AS v, 20 AS bins FROM cleaned WHERE age IS NOT NULL UNION ALL SELECT 'ef' AS series, CAST(ef AS DOUBLE) AS v, 20 AS bins FROM cleaned WHERE ef IS NOT NULL UNION ALL SELECT 'los_days' AS series, CAST(los_days AS DOUBLE) AS v, 30 AS bins FROM cleaned WHERE los_days IS NOT NULL AND los_days <= 30) x JOIN (SELECT series, min(v) AS lo, max(v) AS hi FROM (SELECT 'age' AS series, CAST(age AS DOUBLE) AS v, 20 AS bins FROM cleaned WHERE age IS NOT NULL UNION ALL SELECT 'ef' AS series, CAST(ef AS DOUBLE) AS v, 20 AS bins FROM cleaned WHERE ef IS NOT NULL UNION ALL SELECT 'los_days' AS series, CAST(los_days AS DOUBLE) AS v, 30 AS bins FROM cleaned WHERE los_days IS NOT NULL AND los_days <= 30) GROUP BY series) r ON x.series = r.series)
           GROUP BY series, b) c
  ON e.series = c.series AND e.bin = c.bin
ORDER BY e.series, e.bin
