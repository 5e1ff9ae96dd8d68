SELECT site, zone, ts, occupancy, waiting, weather_temp, weather_status, ingest_seq
FROM {readings} r
QUALIFY row_number() OVER (PARTITION BY site, zone ORDER BY ts DESC, ingest_seq DESC) = 1
