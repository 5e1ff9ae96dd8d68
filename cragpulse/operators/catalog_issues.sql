WITH routed AS (SELECT DISTINCT site FROM {route_sites} rs),
places AS (SELECT DISTINCT location FROM weather_obs)
SELECT site, issue FROM (
    SELECT g.gym_name AS site, 'unknown_scraper' AS issue FROM gyms g
    WHERE g.scraper NOT IN ('crowd_json', 'pointer', 'zone_bars', 'hall_board', 'headcount', 'framed')
    UNION ALL
    SELECT g.gym_name, 'no_route' FROM gyms g
    WHERE g.scraper IN ('pointer', 'zone_bars', 'hall_board', 'headcount')
      AND g.gym_name NOT IN (SELECT site FROM routed)
    UNION ALL
    SELECT g.gym_name, 'no_coordinates' FROM gyms g WHERE g.lat IS NULL OR g.lon IS NULL
    UNION ALL
    SELECT g.gym_name, 'unknown_location' FROM gyms g WHERE g.location NOT IN (SELECT location FROM places)
)
