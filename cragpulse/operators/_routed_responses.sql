SELECT p.site, p.run_id, p.scraper, rs.zone_pos, rs.endpoint_url, e.status_code AS e_status, e.body AS e_body
FROM {gym_runs} p
JOIN {route_sites} rs ON rs.site = p.site
LEFT JOIN (SELECT * FROM {latest_responses} l WHERE method = 'GET') e
    ON e.run_id = p.run_id AND e.url = rs.endpoint_url
