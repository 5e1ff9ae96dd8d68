SELECT ts,
    CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
    strftime(ts, '%A') AS weekday_name,
    strftime(ts, '%H:%M') AS hhmm,
    round_even(hour(ts) + minute(ts) / 60.0, 2) AS decimal_hour
FROM (SELECT DISTINCT ts FROM {readings} r)
