WITH b AS (
    SELECT site, zone, min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1
    FROM {readings} r GROUP BY ALL
),
days AS (
    SELECT site, zone, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b
)
SELECT site, zone, CAST(day AS TIMESTAMP) + to_minutes(m) AS ts
FROM days, (SELECT unnest(generate_series(440, 1420, 20)) AS m) mm
