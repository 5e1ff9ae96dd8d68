SELECT site, zone, ts, occupancy, waiting, weather_temp, weather_status, ingest_seq
FROM {on_grid} g WHERE on_grid
