WITH vals AS (SELECT DISTINCT nullif(weather_status, '') AS value FROM occupancy_log),
cats AS (SELECT list(value ORDER BY value) AS c FROM vals WHERE value IS NOT NULL)
SELECT value, list_transform(coalesce(cats.c, []::VARCHAR[]), lambda x: CASE WHEN x = value THEN 1 ELSE 0 END) AS indicators
FROM vals CROSS JOIN cats
