SELECT ts,
    CAST(ts AS DATE) + to_seconds(
        CAST(hour(ts) * 3600 + minute(ts) * 60 + floor(second(ts)) AS BIGINT)
        + ((1200 - (hour(ts) * 3600 + minute(ts) * 60 + CAST(floor(second(ts)) AS BIGINT)) % 1200) % 1200)
    ) AS next_ts
FROM (SELECT DISTINCT ts FROM {readings} r)
