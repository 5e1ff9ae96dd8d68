SELECT r.run_id, g.gym_id, g.gym_name AS site, g.url, g.location, g.scraper
FROM (SELECT DISTINCT run_id FROM payloads) r CROSS JOIN gyms g
