-- death_causes: doubled white space lets every free-standing slash be cut out with its neighbours
SELECT * FROM (WITH parts AS (
    SELECT r.rowid AS death, upper(trim(brought_dead)) = 'Y' AS dead,
           trim(regexp_replace(unnest(regexp_split_to_array(regexp_replace(lower(coalesce(cause_of_death, '')), '\s', '  ', 'g'), ';| / ')), '\s+', ' ', 'g')) AS cause
    FROM (SELECT row_number() OVER () AS rowid, * FROM mortality_exports) r
), named AS (SELECT DISTINCT death, cause, dead FROM parts WHERE cause <> '')
SELECT cause, count(*) AS deaths, count(*) FILTER (WHERE dead) AS brought_dead,
       100.0 * count(*) / (SELECT count(DISTINCT death) FROM named) AS share_pct
FROM named GROUP BY cause
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE dead), NULL
FROM (SELECT death, any_value(dead) AS dead FROM parts WHERE death NOT IN (SELECT death FROM named) GROUP BY death) HAVING count(*) > 0)
