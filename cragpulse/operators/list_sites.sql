WITH n AS (SELECT DISTINCT gym_name AS site FROM occupancy_log WHERE gym_name IS NOT NULL)
SELECT site, CAST(row_number() OVER (ORDER BY site) AS INTEGER) AS pos,
    site IN (SELECT gym_name FROM gyms) AS in_catalog,
    (SELECT count(*) FROM gyms) AS catalog_sites
FROM n
