SELECT site, CAST(ts AS DATE) AS day, strftime(ts, '%H:%M') AS hhmm, zone, occupancy, ingest_seq,
    CAST(row_number() OVER (PARTITION BY site, CAST(ts AS DATE), zone ORDER BY ts, ingest_seq, occupancy) AS INTEGER) AS pos
FROM {readings} r
