WITH s AS (SELECT * FROM {scoring_rows} x),
v AS (SELECT list(name ORDER BY position) AS names FROM feature_names)
SELECT s.site, s.zone,
    list_transform(v.names, lambda n:
        CASE WHEN n = 'weather_temp' THEN coalesce(s.weather_temp, 0.0)
             WHEN n = 'time' THEN s.decimal_hour
             WHEN n = s.site OR n = s.weekday_name OR n = s.weather_status THEN 1.0
             ELSE 0.0 END) AS vector
FROM s CROSS JOIN v
