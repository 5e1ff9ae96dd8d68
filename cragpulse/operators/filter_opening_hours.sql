SELECT * FROM {readings} r
WHERE hour(ts) * 60 + minute(ts) BETWEEN 7 * 60 AND 23 * 60
