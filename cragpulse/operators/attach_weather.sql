SELECT p.site, p.run_id, p.location, w.weather_temp, w.weather_status
FROM {gym_runs} p LEFT JOIN {normalize_weather} w ON w.run_id = p.run_id AND w.location = p.location
