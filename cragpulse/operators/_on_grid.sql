SELECT *,
    second(ts) = 0 AND microsecond(ts) = 0
    AND (hour(ts) * 60 + minute(ts)) % 20 = 0
    AND hour(ts) * 60 + minute(ts) BETWEEN 440 AND 1420 AS on_grid
FROM {readings} r
