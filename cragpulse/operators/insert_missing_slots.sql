WITH s AS (
    SELECT site, zone, ts, occupancy, weather_temp, weather_status, ingest_seq
    FROM {readings} r
    QUALIFY row_number() OVER (PARTITION BY site, zone, ts ORDER BY ingest_seq DESC) = 1
),
b AS (SELECT site, zone, min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1 FROM s GROUP BY ALL),
days AS (SELECT site, zone, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
grid AS (
    SELECT site, zone, CAST(day AS TIMESTAMP) + to_minutes(m) AS ts
    FROM days, (SELECT unnest(generate_series(440, 1420, 20)) AS m) mm
)
SELECT * FROM s
UNION ALL
SELECT g.site, g.zone, g.ts, NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR, NULL::BIGINT
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.site = g.site AND s.zone = g.zone AND s.ts = g.ts)
