WITH r AS (SELECT * FROM {readings} x),
target AS (
    SELECT CAST(m AS DATE) + to_seconds(
        CAST(hour(m) * 3600 + minute(m) * 60 + floor(second(m)) AS BIGINT)
        + ((1200 - (hour(m) * 3600 + minute(m) * 60 + CAST(floor(second(m)) AS BIGINT)) % 1200) % 1200)
        + 1200) AS target_ts
    FROM (SELECT max(ts) AS m FROM r)
),
keys AS (SELECT DISTINCT site, zone FROM r),
latest AS (
    SELECT site, zone, weather_temp, weather_status FROM r
    WHERE weather_temp IS NOT NULL AND weather_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, zone ORDER BY ts DESC, ingest_seq DESC) = 1
)
SELECT k.site, k.zone, t.target_ts, strftime(t.target_ts, '%A') AS weekday_name,
    round_even(hour(t.target_ts) + minute(t.target_ts) / 60.0, 2) AS decimal_hour,
    l.weather_temp, l.weather_status
FROM keys k CROSS JOIN target t LEFT JOIN latest l USING (site, zone)
