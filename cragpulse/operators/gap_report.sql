WITH k AS (SELECT DISTINCT site, zone FROM {readings} r),
m AS (SELECT site, zone, count(*) AS n FROM {find_missing_slots} x GROUP BY ALL),
o AS (SELECT site, zone, count(*) AS n FROM {find_off_grid} y GROUP BY ALL)
SELECT k.site, k.zone, coalesce(m.n, 0) AS missing_slots, coalesce(o.n, 0) AS off_grid
FROM k LEFT JOIN m USING (site, zone) LEFT JOIN o USING (site, zone)
