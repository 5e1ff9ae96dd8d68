SELECT occupancy AS label, weather_temp,
    round_even(hour(ts) + minute(ts) / 60.0, 2) AS decimal_hour,
    strftime(ts, '%A') AS weekday_name, site, zone, weather_status
FROM {readings} r
WHERE occupancy IS NOT NULL AND weather_temp IS NOT NULL AND weather_status IS NOT NULL
