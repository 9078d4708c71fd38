-- date_parse_audit: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT count(*) FILTER (WHERE admission_direct) AS label_matches, count(*) FILTER (WHERE NOT admission_direct) AS fallbacks,
    count(*) FILTER (WHERE adm IS NULL) AS unparsed_admissions,
    count(*) FILTER (WHERE TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(nullif(regexp_extract(trim(doa), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3), '') AS INT), TRY_CAST(nullif(regexp_extract(trim(doa), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), '') AS INT), TRY_CAST(nullif(regexp_extract(trim(doa), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), '') AS INT)) AS DATE) IS NULL OR NOT regexp_full_match(coalesce(trim(doa), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AS strict_dayfirst_failures,
    count(*) FILTER (WHERE (CASE WHEN adm IS NOT NULL AND d_mf >= adm THEN d_mf ELSE d_df END) IS NULL) AS unparsed_discharges
FROM dated
