WITH z AS (
    SELECT s.*, p.ts FROM {split_zones} s
    JOIN (SELECT DISTINCT time, ts FROM {parse_format_time} q) p USING (time)
    WHERE p.ts IS NOT NULL
),
e AS (SELECT gym_name, ts, zone_names, zone_values, unnest(generate_series(1, len(zone_names))) AS i FROM z),
g AS (
    SELECT gym_name AS site, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, strftime(ts, '%H:%M') AS hhmm,
        zone_names, i,
        CASE WHEN count(zone_values[i]) > 0
            THEN CAST(round_even(avg(CAST(zone_values[i] AS DECIMAL(20, 6))), 0) AS DOUBLE) END AS m
    FROM e GROUP BY ALL
)
SELECT site, weekday, hhmm, first(zone_names) AS zones, list(m ORDER BY i) AS means
FROM g GROUP BY site, weekday, hhmm
