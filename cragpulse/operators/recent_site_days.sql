WITH recent AS (
    SELECT * FROM {readings} r
    WHERE CAST(ts AS DATE) BETWEEN
        (SELECT max(CAST(ts AS DATE)) FROM {readings} m) - INTERVAL 30 DAY
        AND (SELECT max(CAST(ts AS DATE)) FROM {readings} m)
)
SELECT site, CAST(ts AS DATE) AS day, count(*) AS n_rows, count(DISTINCT ts) AS n_times
FROM recent GROUP BY ALL
