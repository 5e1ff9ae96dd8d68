WITH w AS (SELECT DISTINCT * FROM weather_obs),
per_run AS (
    SELECT location, CAST(run_started_at AS DATE) AS day, run_id, bool_or(ok) AS found, count(*) AS n
    FROM w GROUP BY ALL
)
SELECT location, day, count(*) AS runs, count(*) FILTER (WHERE NOT found) AS runs_failed, sum(n) AS attempts
FROM per_run GROUP BY ALL
