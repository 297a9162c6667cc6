WITH RECURSIVE uses AS (
    SELECT DISTINCT gen_code, site_code, unnest(['site ' || site_code, 'point ' || poc_code]) AS place
    FROM generation_raw WHERE gen_code IS NOT NULL
),
reachable AS (
    SELECT DISTINCT gen_code, gen_code AS other FROM uses
    UNION
    SELECT r.gen_code, b.gen_code
    FROM reachable r JOIN uses a ON a.gen_code = r.other JOIN uses b ON b.place = a.place
),
members AS (SELECT gen_code, min(other) AS group_code FROM reachable GROUP BY ALL)
SELECT gen_code, group_code, group_units, group_sites
FROM members JOIN (
    SELECT group_code, count(DISTINCT gen_code) AS group_units,
        count(DISTINCT site_code) AS group_sites
    FROM members JOIN uses USING (gen_code) GROUP BY ALL
) USING (group_code)
