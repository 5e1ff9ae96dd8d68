WITH d AS (SELECT * FROM {dispatch_extractors} x),
k AS (SELECT site, run_id FROM {drop_empty_readings} y),
g AS (
    SELECT d.run_id,
        CAST(count(*) FILTER (WHERE d.parse_ok) AS INTEGER) AS gyms_ok,
        CAST(count(*) FILTER (WHERE NOT d.parse_ok) AS INTEGER) AS gyms_failed,
        CAST(count(*) FILTER (WHERE d.parse_ok AND k.site IS NULL) AS INTEGER) AS gyms_empty
    FROM d LEFT JOIN k ON k.site = d.site AND k.run_id = d.run_id
    GROUP BY d.run_id
),
b AS (
    SELECT ingest_seq AS run_id, CAST(count(*) AS INTEGER) AS readings,
        CAST(count(*) FILTER (WHERE weather_status IS NULL) AS INTEGER) AS weather_missing
    FROM {ingest_batch} z GROUP BY ingest_seq
)
SELECT s.run_id, s.slot_ts, s.stored,
    coalesce(g.gyms_ok, 0) AS gyms_ok, coalesce(g.gyms_failed, 0) AS gyms_failed,
    coalesce(g.gyms_empty, 0) AS gyms_empty, coalesce(b.readings, 0) AS readings,
    coalesce(b.weather_missing, 0) AS weather_missing
FROM {slots_of_runs} s LEFT JOIN g USING (run_id) LEFT JOIN b USING (run_id)
