SELECT d.site, d.run_id, d.scraper, d.reason, s.slot_ts
FROM {dispatch_extractors} d JOIN {slots_of_runs} s ON s.run_id = d.run_id
WHERE NOT d.parse_ok AND s.stored
