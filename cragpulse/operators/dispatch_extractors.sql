WITH ex AS (
    SELECT * FROM {extract_crowd_json} a
    UNION ALL SELECT * FROM {extract_margin_percent} b
    UNION ALL SELECT * FROM {extract_pointer_percent} c
    UNION ALL SELECT * FROM {extract_zone_bars} d
    UNION ALL SELECT * FROM {extract_hall_board} e
    UNION ALL SELECT * FROM {extract_headcount_ratio} f
    UNION ALL SELECT * FROM {extract_framed_percent} g
),
p AS (
    SELECT gr.site, gr.run_id, gr.scraper,
        CASE WHEN gr.scraper NOT IN ('crowd_json', 'pointer', 'zone_bars', 'hall_board', 'headcount', 'framed')
                THEN 'unknown_scraper'
             WHEN gr.scraper IN ('pointer', 'zone_bars', 'hall_board', 'headcount')
                  AND gr.site NOT IN (SELECT site FROM {route_sites} rs) THEN 'no_route' END AS skip
    FROM {gym_runs} gr
)
SELECT p.site, p.run_id, p.scraper, NULL::DOUBLE[] AS zones, false AS parse_ok, p.skip AS reason
FROM p WHERE p.skip IS NOT NULL
UNION ALL
SELECT p.site, p.run_id, p.scraper, ex.zones, ex.parse_ok,
    CASE WHEN ex.parse_ok THEN NULL ELSE 'failed' END
FROM p JOIN ex ON ex.site = p.site AND ex.run_id = p.run_id WHERE p.skip IS NULL
