SELECT site, zone, ts,
    arg_max(occupancy, ingest_seq) AS occupancy,
    arg_max(waiting, ingest_seq) AS waiting,
    arg_max(weather_temp, ingest_seq) AS weather_temp,
    arg_max(weather_status, ingest_seq) AS weather_status,
    max(ingest_seq) AS ingest_seq
FROM (SELECT * FROM {readings} r QUALIFY row_number() OVER (PARTITION BY site, zone, ts ORDER BY ingest_seq DESC) = 1) d
GROUP BY site, zone, ts
