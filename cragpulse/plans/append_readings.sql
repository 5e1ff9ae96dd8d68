SELECT site, zone, ts, occupancy, waiting, weather_temp, weather_status, ingest_seq FROM {readings} r
UNION ALL
SELECT site, zone, ts, occupancy, NULL::DOUBLE AS waiting, weather_temp, weather_status, ingest_seq
FROM {ingest_batch} b
