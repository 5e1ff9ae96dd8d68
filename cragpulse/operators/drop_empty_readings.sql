SELECT site, run_id, zones FROM {dispatch_extractors} d
WHERE parse_ok AND len(list_filter(zones, lambda z: z IS NULL OR z <> 0)) > 0
