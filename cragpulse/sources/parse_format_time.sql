WITH t AS (SELECT DISTINCT time FROM occupancy_log),
p AS (
    SELECT time,
        CASE WHEN regexp_full_match(time, '(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})') THEN
            try(make_timestamp(
                CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 1) AS BIGINT),
                CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 2) AS BIGINT),
                CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 3) AS BIGINT),
                CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 4) AS BIGINT),
                CAST(regexp_extract(time, '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$', 5) AS BIGINT),
                0))
        END AS ts
    FROM t
)
SELECT time, ts, strftime(ts, '%Y/%m/%d %H:%M') AS formatted FROM p
