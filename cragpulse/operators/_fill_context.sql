WITH t AS (SELECT * FROM {insert_missing_slots} x),
d AS (
    SELECT site, zone, CAST(ts AS DATE) AS day, ts, occupancy AS y, weather_temp AS w, weather_status AS s
    FROM t WHERE occupancy IS NOT NULL AND weather_temp IS NOT NULL AND weather_status IS NOT NULL
),
cnt AS (SELECT site, zone, day, count(*) AS n, avg(y) AS my, avg(w) AS mw FROM d GROUP BY ALL),
tg AS (SELECT site, zone, CAST(ts AS DATE) AS day, ts FROM t WHERE occupancy IS NULL),
bef AS (
    SELECT tg.site, tg.zone, tg.ts, d.ts AS dts, d.y, d.w, d.s,
        row_number() OVER (PARTITION BY tg.site, tg.zone, tg.ts ORDER BY d.ts DESC) AS k
    FROM tg JOIN d ON tg.site = d.site AND tg.zone = d.zone AND tg.day = d.day AND d.ts < tg.ts
),
aft AS (
    SELECT tg.site, tg.zone, tg.ts, d.ts AS dts, d.y, d.w, d.s,
        row_number() OVER (PARTITION BY tg.site, tg.zone, tg.ts ORDER BY d.ts ASC) AS k
    FROM tg JOIN d ON tg.site = d.site AND tg.zone = d.zone AND tg.day = d.day AND d.ts > tg.ts
),
ctx AS (
    SELECT tg.site, tg.zone, tg.ts, coalesce(c.n, 0) AS n, c.my, c.mw,
        b1.dts AS b1t, b1.y AS b1y, b1.w AS b1w, b1.s AS b1s,
        b2.dts AS b2t, b2.y AS b2y, b2.w AS b2w,
        a1.dts AS a1t, a1.y AS a1y, a1.w AS a1w, a1.s AS a1s,
        a2.dts AS a2t, a2.y AS a2y, a2.w AS a2w
    FROM tg
    LEFT JOIN cnt c ON c.site = tg.site AND c.zone = tg.zone AND c.day = tg.day
    LEFT JOIN bef b1 ON b1.site = tg.site AND b1.zone = tg.zone AND b1.ts = tg.ts AND b1.k = 1
    LEFT JOIN bef b2 ON b2.site = tg.site AND b2.zone = tg.zone AND b2.ts = tg.ts AND b2.k = 2
    LEFT JOIN aft a1 ON a1.site = tg.site AND a1.zone = tg.zone AND a1.ts = tg.ts AND a1.k = 1
    LEFT JOIN aft a2 ON a2.site = tg.site AND a2.zone = tg.zone AND a2.ts = tg.ts AND a2.k = 2
),
m AS (
    SELECT *,
        CASE WHEN n = 0 THEN 'no_donor' WHEN n < 6 THEN 'day_mean'
             WHEN b1t IS NULL THEN 'left_edge' WHEN a1t IS NULL THEN 'right_edge'
             ELSE 'interior' END AS method
    FROM ctx
),
lines AS (
    SELECT *,
        CASE method
            WHEN 'interior' THEN b1y + (a1y - b1y) * (epoch(ts) - epoch(b1t)) / (epoch(a1t) - epoch(b1t))
            WHEN 'left_edge' THEN a1y + (a2y - a1y) * (epoch(ts) - epoch(a1t)) / (epoch(a2t) - epoch(a1t))
            WHEN 'right_edge' THEN b2y + (b1y - b2y) * (epoch(ts) - epoch(b2t)) / (epoch(b1t) - epoch(b2t))
        END AS line_y,
        CASE method
            WHEN 'interior' THEN b1w + (a1w - b1w) * (epoch(ts) - epoch(b1t)) / (epoch(a1t) - epoch(b1t))
            WHEN 'left_edge' THEN a1w + (a2w - a1w) * (epoch(ts) - epoch(a1t)) / (epoch(a2t) - epoch(a1t))
            WHEN 'right_edge' THEN b2w + (b1w - b2w) * (epoch(ts) - epoch(b2t)) / (epoch(b1t) - epoch(b2t))
        END AS line_w
    FROM m
)
SELECT site, zone, ts, method, n AS donors,
    CASE WHEN method IN ('interior', 'left_edge', 'right_edge') THEN greatest(round_even(line_y, 0), 0.0)
         WHEN method = 'day_mean' THEN my END AS fill_occupancy,
    CASE WHEN method IN ('interior', 'left_edge', 'right_edge') THEN round_even(line_w, 0)
         WHEN method = 'day_mean' THEN mw END AS fill_temp,
    CASE WHEN n > 0 THEN coalesce(b1s, a1s) END AS fill_status
FROM lines
