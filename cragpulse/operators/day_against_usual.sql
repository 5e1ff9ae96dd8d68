WITH days AS (SELECT DISTINCT site, zone, CAST(ts AS DATE) AS day FROM {readings} r)
SELECT d.site, d.zone, d.day, u.hhmm, r.occupancy, u.mean_occupancy AS usual,
    r.occupancy - u.mean_occupancy AS difference
FROM days d
JOIN {weekday_profile} u ON u.site = d.site AND u.zone = d.zone AND u.weekday = isodow(d.day) - 1
LEFT JOIN {dedupe_readings} r ON r.site = d.site AND r.zone = d.zone
    AND CAST(r.ts AS DATE) = d.day AND strftime(r.ts, '%H:%M') = u.hhmm
