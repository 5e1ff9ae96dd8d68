WITH f AS (SELECT * FROM {crowd_pairs} cp WHERE c_status IS NULL OR c_status <> 200),
h AS (SELECT * FROM {latest_responses} l WHERE method = 'GET'),
m AS (
    SELECT f.site, f.run_id, h.status_code AS h_status,
        CASE WHEN regexp_matches(h.body, 'style="margin-left:(\d+(?:\.\d+)?)%"')
            THEN CAST(regexp_extract(h.body, 'style="margin-left:(\d+(?:\.\d+)?)%"', 1) AS DOUBLE) END AS margin
    FROM f LEFT JOIN h ON h.run_id = f.run_id AND h.url = f.url
)
SELECT site, run_id,
    CASE WHEN h_status = 200 AND margin IS NOT NULL THEN [CAST(floor(margin) AS DOUBLE)] ELSE [0.0] END AS zones,
    coalesce(h_status = 200 AND margin IS NOT NULL, false) AS parse_ok
FROM m
