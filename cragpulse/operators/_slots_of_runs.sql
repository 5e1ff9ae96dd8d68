WITH runs AS (SELECT run_id, min(run_started_at) AS run_started_at FROM payloads GROUP BY run_id),
local AS (
    SELECT run_id, run_started_at,
        timezone('Europe/Berlin', timezone('UTC', run_started_at)) AS local_ts
    FROM runs
),
slots AS (
    SELECT *,
        date_trunc('hour', local_ts) + to_minutes(CAST(least(40, 20 * floor((minute(local_ts) + 9) / 20)) AS BIGINT)) AS slot_ts
    FROM local
)
SELECT *,
    hour(slot_ts) * 60 + minute(slot_ts) BETWEEN 420 AND 1380 AS stored,
    CAST(count(*) OVER (PARTITION BY slot_ts) AS INTEGER) AS runs_in_slot
FROM slots
