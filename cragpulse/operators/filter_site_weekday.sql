WITH r AS (SELECT * FROM {readings} x),
best AS (
    SELECT site FROM r GROUP BY site ORDER BY count(*) DESC, site ASC LIMIT 1
)
SELECT r.* FROM r JOIN best USING (site)
WHERE isodow(r.ts) = 1
