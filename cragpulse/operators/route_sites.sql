SELECT g.gym_name AS site, r.scraper, r.route_id, r.priority, r.zone_pos, r.endpoint_url
FROM gyms g JOIN routes r ON r.scraper = g.scraper AND contains(g.gym_name, r.fragment)
QUALIFY r.priority = min(r.priority) OVER (PARTITION BY g.gym_name)
