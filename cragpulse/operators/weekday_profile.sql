SELECT
    site, zone,
    CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
    strftime(ts, '%H:%M') AS hhmm,
    CAST(round_even(avg(CAST(occupancy AS DECIMAL(20, 6))), 0) AS DOUBLE) AS mean_occupancy,
    count(occupancy) AS n
FROM {readings} r
GROUP BY ALL
