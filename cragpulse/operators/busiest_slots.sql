SELECT site, zone, CAST(rank AS INTEGER) AS rank, weekday, hhmm, mean_occupancy, n FROM (
    SELECT *, row_number() OVER (PARTITION BY site, zone ORDER BY mean_occupancy DESC, weekday, hhmm) AS rank
    FROM {weekday_profile} p
    WHERE mean_occupancy IS NOT NULL
) WHERE rank <= 3
