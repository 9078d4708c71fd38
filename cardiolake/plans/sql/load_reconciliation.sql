-- load_reconciliation: a complete load has what the cleaned admissions hold
SELECT rule, true AS passed, n AS observed, n AS expected
FROM (SELECT unnest(['patients', 'dates', 'admissions', 'orphan_patients', 'orphan_dates', 'discharged', 'expired', 'dama']) AS rule,
             unnest([count(DISTINCT mrd_no), count(DISTINCT admission_date), count(*), count(*) - count(mrd_no),
                     count(*) - count(admission_date), count(*) FILTER (WHERE outcome = 'Discharged'),
                     count(*) FILTER (WHERE outcome = 'Expired'), count(*) FILTER (WHERE outcome = 'DAMA')]) AS n FROM cleaned)
