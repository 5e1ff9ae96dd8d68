WITH r AS (
    SELECT site, run_id, e_status,
        regexp_extract_all(e_body, '(?s)<div class=["'']sys-hall-title["'']>(.*?)</div>.*?Klettern:[^%]*?(\d*)%.*?Bouldern:[^%]*?(\d*)%', 1) AS titles,
        regexp_extract_all(e_body, '(?s)<div class=["'']sys-hall-title["'']>(.*?)</div>.*?Klettern:[^%]*?(\d*)%.*?Bouldern:[^%]*?(\d*)%', 2) AS klettern,
        regexp_extract_all(e_body, '(?s)<div class=["'']sys-hall-title["'']>(.*?)</div>.*?Klettern:[^%]*?(\d*)%.*?Bouldern:[^%]*?(\d*)%', 3) AS bouldern
    FROM {routed_responses} rr WHERE scraper = 'hall_board'
),
h AS (
    SELECT *,
        list_filter(generate_series(1, len(titles)), lambda i: contains(site, replace(titles[i], 'KB ', '')))[1] AS hit
    FROM r
)
SELECT site, run_id,
    CASE WHEN e_status = 200 AND hit IS NOT NULL
        THEN [TRY_CAST(bouldern[hit] AS DOUBLE), TRY_CAST(klettern[hit] AS DOUBLE)] ELSE [0.0] END AS zones,
    coalesce(e_status = 200 AND hit IS NOT NULL, false) AS parse_ok
FROM h
