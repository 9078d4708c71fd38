-- model_relationships: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT mrd_no, count(*) AS rows FROM m_fact f WHERE mrd_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_patient p WHERE p.mrd_no = f.mrd_no) GROUP BY mrd_no
