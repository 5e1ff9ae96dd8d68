WITH g AS (SELECT * FROM {fill_gaps} x),
kept AS (
    SELECT site, zone, ts, occupancy, weather_temp, weather_status FROM g
    WHERE second(ts) = 0 AND (hour(ts) * 60 + minute(ts)) % 20 = 0
      AND hour(ts) * 60 + minute(ts) BETWEEN 440 AND 1420
      AND occupancy IS NOT NULL AND weather_temp IS NOT NULL AND weather_status IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY ts DESC, site, zone) AS rn FROM kept
