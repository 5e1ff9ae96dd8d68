SELECT strftime(ts, '%Y/%m/%d %H:%M') AS current_time, site AS gym_name, zone,
    CASE WHEN occupancy = floor(occupancy) THEN CAST(CAST(floor(occupancy) AS BIGINT) AS VARCHAR)
         ELSE CAST(occupancy AS VARCHAR) END AS occupancy,
    CASE WHEN weather_temp = floor(weather_temp) THEN CAST(CAST(floor(weather_temp) AS BIGINT) AS VARCHAR)
         ELSE CAST(weather_temp AS VARCHAR) END AS weather_temp,
    weather_status
FROM {repair_series} r
