-- readmission_analysis: the next admission of a patient by a lateral lookup instead of a window
SELECT c.sno, CASE WHEN ok THEN n.sno END AS next_sno, CASE WHEN ok THEN CAST(n.admission_date - z AS INTEGER) END AS gap_days,
       CASE WHEN NOT ok THEN NULL WHEN n.sno IS NOT NULL THEN n.admission_date - z <= 30
            WHEN z + 30 <= DATE '2019-03-31' THEN false END AS readmitted
FROM (SELECT *, admission_date + CAST(least(los_days, 100000) AS INTEGER) - 1 AS z,
             coalesce(mrd_no <> '9999999' AND outcome <> 'Expired' AND admission_date IS NOT NULL AND los_days >= 1, false) AS ok
      FROM cleaned) c
LEFT JOIN (SELECT a.sno AS of, min((b.admission_date, b.sno)) AS first
           FROM cleaned a JOIN cleaned b ON a.mrd_no = b.mrd_no AND (b.admission_date, b.sno) > (a.admission_date, a.sno)
           WHERE a.mrd_no <> '9999999' AND a.admission_date IS NOT NULL AND b.admission_date IS NOT NULL GROUP BY 1) f ON f.of = c.sno
LEFT JOIN cleaned n ON n.sno = f.first[2]
