WITH r AS (
    SELECT site, run_id, e_status, regexp_extract_all(e_body, '<span data-value="(\d*)"', 1) AS spans
    FROM {routed_responses} rr WHERE scraper = 'headcount'
),
v AS (
    SELECT *,
        CASE WHEN len(spans) = 2 AND spans[1] <> '' AND spans[2] <> ''
                  AND CAST(spans[1] AS DOUBLE) + CAST(spans[2] AS DOUBLE) <> 0
            THEN floor(CAST(spans[1] AS DOUBLE) / (CAST(spans[2] AS DOUBLE) + CAST(spans[1] AS DOUBLE)) * 100.0) END AS val
    FROM r
)
SELECT site, run_id,
    CASE WHEN e_status = 200 AND val IS NOT NULL THEN [CAST(val AS DOUBLE)] ELSE [0.0] END AS zones,
    coalesce(e_status = 200 AND val IS NOT NULL, false) AS parse_ok
FROM v
