-- death_register_check: each side looked up in the other
, register AS (SELECT sno, CASE WHEN upper(trim(mrd_no)) NOT IN ('', 'NA', 'N/A', 'NULL', 'NAN') THEN trim(mrd_no) END AS mrd_no FROM mortality_exports)
SELECT 'register' AS source, sno, mrd_no,
       CASE WHEN mrd_no IS NULL OR mrd_no = '9999999' THEN 'unidentified'
            WHEN mrd_no IN (SELECT mrd_no FROM cleaned WHERE outcome = 'Expired' AND mrd_no IS NOT NULL) THEN 'matched'
            WHEN mrd_no IN (SELECT mrd_no FROM cleaned WHERE mrd_no IS NOT NULL) THEN 'no death recorded' ELSE 'never admitted' END AS status
FROM register
UNION ALL
SELECT 'admission', CAST(sno AS VARCHAR), mrd_no,
       CASE WHEN mrd_no IS NULL OR mrd_no = '9999999' THEN 'unidentified'
            WHEN mrd_no IN (SELECT mrd_no FROM register WHERE mrd_no IS NOT NULL) THEN 'matched' ELSE 'not registered' END
FROM cleaned WHERE outcome = 'Expired'
