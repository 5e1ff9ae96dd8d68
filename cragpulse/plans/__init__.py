"""End-to-end jobs composed from the operators: ingest, repair, forecast."""
