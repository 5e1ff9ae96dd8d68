WITH layout AS (
    SELECT g.gym_name, arg_min(z.zones, z.priority) AS zones
    FROM (SELECT DISTINCT gym_name FROM occupancy_log) g
    JOIN zone_layouts z ON z.pattern IS NULL OR contains(g.gym_name, z.pattern)
    GROUP BY g.gym_name
),
parsed AS (
    SELECT l.*, lay.zones,
        CASE WHEN regexp_full_match(l.time, '(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})') THEN
            try(make_timestamp(
                CAST(regexp_extract(l.time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 1) AS BIGINT),
                CAST(regexp_extract(l.time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 2) AS BIGINT),
                CAST(regexp_extract(l.time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 3) AS BIGINT),
                CAST(regexp_extract(l.time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 4) AS BIGINT),
                CAST(regexp_extract(l.time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 5) AS BIGINT),
                0))
        END AS ts
    FROM (SELECT * FROM occupancy_log WHERE occupancy IS NOT NULL) l LEFT JOIN layout lay USING (gym_name)
),
zoned AS (
    SELECT *, unnest(generate_series(1, len(zones))) AS i
    FROM parsed
    WHERE ts IS NOT NULL
)
SELECT
    gym_name AS site,
    zones[i] AS zone,
    ts,
    CASE WHEN occupancy IS NOT NULL
          AND regexp_full_match(trim(string_split(occupancy, '/')[i]), '[+-]?(\d+(\.\d*)?|\.\d+)')
        THEN CAST(trim(string_split(occupancy, '/')[i]) AS DOUBLE) END AS occupancy,
    waiting,
    CASE WHEN weather_status IS NULL OR weather_status = '' THEN NULL
        ELSE CAST(weather_temp AS DOUBLE) END AS weather_temp,
    CASE WHEN weather_status IS NULL OR weather_status = '' THEN NULL
        ELSE weather_status END AS weather_status,
    run_id AS ingest_seq
FROM zoned
