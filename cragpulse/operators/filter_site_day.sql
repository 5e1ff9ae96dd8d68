WITH r AS (SELECT * FROM {readings} x),
best AS (
    SELECT site, max(CAST(ts AS DATE)) AS day
    FROM r GROUP BY site
    ORDER BY count(*) DESC, site ASC LIMIT 1
)
SELECT r.ts, r.zone, r.occupancy, r.waiting, r.ingest_seq
FROM r JOIN best ON r.site = best.site AND CAST(r.ts AS DATE) = best.day
