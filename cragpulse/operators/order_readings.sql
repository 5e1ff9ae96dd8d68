SELECT row_number() OVER (ORDER BY ts, site, zone, ingest_seq) AS pos,
    site, zone, ts, occupancy, ingest_seq
FROM {readings} r
