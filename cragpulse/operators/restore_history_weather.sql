WITH w AS (
    SELECT n.location, n.run_id, n.weather_temp, n.weather_status, timezone('Europe/Berlin', timezone('UTC', r.started)) AS local_ts
    FROM {normalize_weather} n JOIN (SELECT run_id, min(run_started_at) AS started FROM weather_obs GROUP BY run_id) r USING (run_id)
    WHERE n.weather_temp IS NOT NULL AND n.weather_status IS NOT NULL
),
landed AS (
    SELECT trim(location) AS place, date_trunc('hour', local_ts) + to_minutes(least(40, (minute(local_ts) + 9) // 20 * 20)) AS slot,
        weather_temp, weather_status,
        row_number() OVER (PARTITION BY trim(location), slot ORDER BY run_id DESC, location) AS k
    FROM w
),
g AS (SELECT gym_name AS site, trim(arg_min(location, gym_id)) AS place FROM gyms GROUP BY gym_name)
SELECT h.site, h.zone, h.ts, h.occupancy,
    CASE WHEN h.weather_temp IS NOT NULL AND h.weather_status IS NOT NULL THEN h.weather_temp ELSE l.weather_temp END AS weather_temp,
    CASE WHEN h.weather_temp IS NOT NULL AND h.weather_status IS NOT NULL THEN h.weather_status ELSE l.weather_status END AS weather_status,
    h.ingest_seq,
    CASE WHEN h.weather_temp IS NOT NULL AND h.weather_status IS NOT NULL THEN 'stored' WHEN l.place IS NOT NULL THEN 'landed' END AS source
FROM {load_history} h LEFT JOIN g USING (site)
LEFT JOIN landed l ON l.place = g.place AND l.k = 1
    AND l.slot = date_trunc('hour', h.ts) + to_minutes(least(40, (minute(h.ts) + 9) // 20 * 20))
