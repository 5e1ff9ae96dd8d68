WITH kept AS (SELECT * FROM {drop_empty_readings} d),
stored AS (SELECT run_id, slot_ts FROM {slots_of_runs} s WHERE stored),
layout AS (
    SELECT g.gym_name, arg_min(z.zones, z.priority) AS names
    FROM gyms g JOIN zone_layouts z ON z.pattern IS NULL OR contains(g.gym_name, z.pattern)
    GROUP BY g.gym_name
),
packed AS (
    SELECT k.site, k.run_id, s.slot_ts, g.location,
        k.zones[1:least(len(lay.names), len(k.zones))] AS vals
    FROM kept k JOIN stored s USING (run_id)
    JOIN gyms g ON g.gym_name = k.site
    JOIN layout lay ON lay.gym_name = k.site
),
batch AS (
    SELECT strftime(p.slot_ts, '%Y/%m/%d %H:%M') AS time, p.site AS gym_name,
        array_to_string(list_transform(p.vals, lambda v:
            CASE WHEN v = floor(v) THEN CAST(CAST(floor(v) AS BIGINT) AS VARCHAR) ELSE CAST(v AS VARCHAR) END), '/') AS occupancy,
        CAST(w.weather_temp AS INTEGER) AS weather_temp, w.weather_status, NULL::DOUBLE AS waiting, p.run_id
    FROM packed p LEFT JOIN {normalize_weather} w ON w.run_id = p.run_id AND w.location = p.location
)
SELECT time, gym_name, occupancy, weather_temp, weather_status, waiting, run_id FROM occupancy_log
UNION ALL
SELECT * FROM batch
