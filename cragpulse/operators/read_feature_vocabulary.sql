SELECT position, name,
    CASE WHEN name IN ('weather_temp', 'time') THEN 'numeric'
         WHEN name IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday') THEN 'weekday'
         WHEN name IN ('Clear', 'Clouds', 'Drizzle', 'Mist', 'Rain', 'Thunderstorm', 'Snow') THEN 'weather'
         ELSE 'site' END AS kind
FROM feature_names
