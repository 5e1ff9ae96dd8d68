WITH kept AS (SELECT * FROM {drop_empty_readings} d),
stored AS (SELECT run_id, slot_ts FROM {slots_of_runs} s WHERE stored),
layout AS (
    SELECT g.gym_name, arg_min(z.zones, z.priority) AS names
    FROM gyms g JOIN zone_layouts z ON z.pattern IS NULL OR contains(g.gym_name, z.pattern)
    GROUP BY g.gym_name
),
rows AS (
    SELECT k.site, k.run_id, s.slot_ts, g.location, lay.names, k.zones,
        unnest(generate_series(1, least(len(lay.names), len(k.zones)))) AS i
    FROM kept k JOIN stored s USING (run_id)
    JOIN gyms g ON g.gym_name = k.site
    JOIN layout lay ON lay.gym_name = k.site
)
SELECT r.site, r.names[r.i] AS zone, r.slot_ts AS ts, r.zones[r.i] AS occupancy,
    w.weather_temp, w.weather_status, r.run_id AS ingest_seq
FROM rows r LEFT JOIN {normalize_weather} w ON w.run_id = r.run_id AND w.location = r.location
