SELECT * FROM {ingest_batch} b
QUALIFY row_number() OVER (PARTITION BY site, zone ORDER BY ts DESC, ingest_seq DESC) = 1
