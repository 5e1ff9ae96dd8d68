WITH b AS (SELECT * FROM {readings} r), a AS (SELECT * FROM {repair_series} x)
SELECT 'before' AS stage, c.column_name, (SELECT count(*) FROM b) AS n_rows,
    CASE c.column_name
        WHEN 'site' THEN (SELECT count(*) FILTER (WHERE site IS NULL) FROM b)
        WHEN 'zone' THEN (SELECT count(*) FILTER (WHERE zone IS NULL) FROM b)
        WHEN 'ts' THEN (SELECT count(*) FILTER (WHERE ts IS NULL) FROM b)
        WHEN 'occupancy' THEN (SELECT count(*) FILTER (WHERE occupancy IS NULL) FROM b)
        WHEN 'weather_temp' THEN (SELECT count(*) FILTER (WHERE weather_temp IS NULL) FROM b)
        WHEN 'weather_status' THEN (SELECT count(*) FILTER (WHERE weather_status IS NULL) FROM b)
    END AS n_null
FROM (VALUES ('site'), ('zone'), ('ts'), ('occupancy'), ('weather_temp'), ('weather_status')) c(column_name)
UNION ALL
SELECT 'after', c.column_name, (SELECT count(*) FROM a),
    CASE c.column_name
        WHEN 'site' THEN (SELECT count(*) FILTER (WHERE site IS NULL) FROM a)
        WHEN 'zone' THEN (SELECT count(*) FILTER (WHERE zone IS NULL) FROM a)
        WHEN 'ts' THEN (SELECT count(*) FILTER (WHERE ts IS NULL) FROM a)
        WHEN 'occupancy' THEN (SELECT count(*) FILTER (WHERE occupancy IS NULL) FROM a)
        WHEN 'weather_temp' THEN (SELECT count(*) FILTER (WHERE weather_temp IS NULL) FROM a)
        WHEN 'weather_status' THEN (SELECT count(*) FILTER (WHERE weather_status IS NULL) FROM a)
    END
FROM (VALUES ('site'), ('zone'), ('ts'), ('occupancy'), ('weather_temp'), ('weather_status')) c(column_name)
