SELECT * FROM {readings} r
WHERE occupancy IS NOT NULL AND weather_temp IS NOT NULL AND weather_status IS NOT NULL
