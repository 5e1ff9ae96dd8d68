WITH own AS (
    SELECT DISTINCT site,
        date_trunc('hour', ts) + to_minutes(least(40, (minute(ts) + 9) // 20 * 20)) AS slot
    FROM {readings} r
),
stored AS (SELECT * FROM own WHERE CAST(slot AS TIME) BETWEEN TIME '07:00' AND TIME '23:00'),
spans AS (SELECT site, min(slot) AS a, max(slot) AS b FROM stored GROUP BY site),
-- Every collected slot of a gym's span; slots that it lacks and that follow one another have had equally many own ones before.
wanted AS (
    SELECT s.site, c.slot, o.slot IS NULL AS missed,
        count(o.slot) OVER (PARTITION BY s.site ORDER BY c.slot) AS before
    FROM spans s
    JOIN (SELECT DISTINCT slot FROM stored) c ON c.slot BETWEEN s.a AND s.b
    LEFT JOIN stored o ON o.site = s.site AND o.slot = c.slot
)
SELECT site, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS missed_slots
FROM wanted WHERE missed GROUP BY site, before
