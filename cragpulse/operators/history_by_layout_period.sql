WITH t AS (
    SELECT DISTINCT time, try(make_timestamp(
        CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 1) AS BIGINT),
        CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 2) AS BIGINT),
        CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 3) AS BIGINT),
        CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 4) AS BIGINT),
        CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 5) AS BIGINT), 0)) AS ts
    FROM occupancy_log
    WHERE regexp_full_match(time, '(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})')
),
l AS (SELECT o.*, t.ts, CAST(t.ts AS DATE) AS day FROM occupancy_log o JOIN t USING (time)
      WHERE o.occupancy IS NOT NULL AND t.ts IS NOT NULL),
d AS (SELECT gym_name, day, max(len(string_split(occupancy, '/'))) AS width FROM l GROUP BY ALL),
-- A date's period starts after the latest earlier date of another width and ends before the next one.
p AS (
    SELECT a.gym_name, a.day, a.width,
        (SELECT min(b.day) FROM d b WHERE b.gym_name = a.gym_name AND b.day <= a.day AND NOT EXISTS (
            SELECT 1 FROM d c WHERE c.gym_name = a.gym_name AND c.day BETWEEN b.day AND a.day AND c.width <> a.width)) AS period_start,
        (SELECT max(b.day) FROM d b WHERE b.gym_name = a.gym_name AND b.day >= a.day AND NOT EXISTS (
            SELECT 1 FROM d c WHERE c.gym_name = a.gym_name AND c.day BETWEEN a.day AND b.day AND c.width <> a.width)) AS period_end
    FROM d a
)
SELECT l.gym_name AS site, 'occupancy' AS zone, l.ts,
    CASE WHEN regexp_full_match(trim(l.occupancy), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim(l.occupancy) AS DOUBLE) END AS occupancy,
    l.run_id AS ingest_seq, p.period_start, p.period_end
FROM l JOIN p USING (gym_name, day) WHERE p.width = 1
UNION ALL
SELECT r.site, r.zone, r.ts, r.occupancy, r.ingest_seq, p.period_start, p.period_end
FROM (SELECT h.* FROM {full_rows} h) r JOIN p ON p.gym_name = r.site AND p.day = CAST(r.ts AS DATE) AND p.width > 1
