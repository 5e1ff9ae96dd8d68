SELECT site, zone, weather_status,
    CAST(round_even(avg(CAST(occupancy AS DECIMAL(20, 6))), 0) AS DOUBLE) AS mean_occupancy,
    count(occupancy) AS n
FROM {readings} r
WHERE weather_status IS NOT NULL
GROUP BY ALL
