SELECT gym_name AS site, url, location, scraper AS extractor, lat, lon,
    CAST(row_number() OVER (ORDER BY gym_name) - 1 AS INTEGER) AS site_pos
FROM gyms
