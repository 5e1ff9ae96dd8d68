SELECT t.site, t.zone, t.ts,
    CASE WHEN f.donors > 0 THEN f.fill_occupancy ELSE t.occupancy END AS occupancy,
    CASE WHEN f.donors > 0 THEN f.fill_temp ELSE t.weather_temp END AS weather_temp,
    CASE WHEN f.donors > 0 THEN f.fill_status ELSE t.weather_status END AS weather_status,
    t.ingest_seq
FROM {insert_missing_slots} t
LEFT JOIN {fill_context} f ON f.site = t.site AND f.zone = t.zone AND f.ts = t.ts
