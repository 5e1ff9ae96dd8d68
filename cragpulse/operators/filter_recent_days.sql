SELECT * FROM {readings} r
WHERE CAST(ts AS DATE) BETWEEN
    (SELECT max(CAST(ts AS DATE)) FROM {readings} m) - INTERVAL 30 DAY
    AND (SELECT max(CAST(ts AS DATE)) FROM {readings} m)
