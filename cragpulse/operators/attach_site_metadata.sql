SELECT r.site, r.zone, r.ts, r.ingest_seq, g.url, g.location, g.scraper
FROM {readings} r LEFT JOIN gyms g ON g.gym_name = r.site
