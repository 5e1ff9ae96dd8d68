WITH w AS (SELECT DISTINCT * FROM weather_obs)
SELECT run_id, location,
    CASE WHEN bool_or(ok) THEN round_even(arg_min(temp_c, attempt) FILTER (WHERE ok), 0) END AS weather_temp,
    CASE WHEN bool_or(ok) THEN arg_min(status, attempt) FILTER (WHERE ok) END AS weather_status,
    CAST(count(DISTINCT attempt) AS INTEGER) AS attempts
FROM w GROUP BY run_id, location
