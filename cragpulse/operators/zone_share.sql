SELECT site, zone, ts, occupancy,
    CASE WHEN count(occupancy) OVER w = count(*) OVER w AND sum(occupancy) OVER w <> 0
        THEN occupancy / sum(occupancy) OVER w END AS share
FROM {dedupe_readings} d
WINDOW w AS (PARTITION BY site, ts)
