SELECT * FROM {ingest_batch} b
