WITH layout AS (
    SELECT g.gym_name, arg_min(z.zones, z.priority) AS zones
    FROM (SELECT DISTINCT gym_name FROM occupancy_log) g
    JOIN zone_layouts z ON z.pattern IS NULL OR contains(g.gym_name, z.pattern)
    GROUP BY g.gym_name
)
SELECT l.time, l.gym_name, l.run_id, l.occupancy, lay.zones AS zone_names,
    list_transform(generate_series(1, len(lay.zones)), lambda i:
        CASE WHEN l.occupancy IS NOT NULL
              AND regexp_full_match(trim(string_split(l.occupancy, '/')[i]), '[+-]?(\d+(\.\d*)?|\.\d+)')
            THEN CAST(trim(string_split(l.occupancy, '/')[i]) AS DOUBLE) END) AS zone_values
FROM occupancy_log l LEFT JOIN layout lay USING (gym_name)
