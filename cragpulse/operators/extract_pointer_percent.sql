WITH r AS (
    SELECT site, run_id, e_status,
        list_filter(
            regexp_extract_all(
                regexp_replace(e_body, '(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)', '', 'g'),
                '(?is)<div\b[^>]*>'),
            lambda t: regexp_matches(t, '(?is)\sclass\s*=\s*(?:"(?:[^"]*\s)?pointer-image(?:\s[^"]*)?"|''(?:[^'']*\s)?pointer-image(?:\s[^'']*)?''|pointer-image[\s/>])')
        )[1] AS tag
    FROM {routed_responses} rr WHERE scraper = 'pointer'
),
s AS (
    SELECT *,
        CASE WHEN regexp_matches(tag, '(?is)\sstyle\s*=\s*(?:"([^"]*)"|''([^'']*)'')')
            THEN regexp_extract(tag, '(?is)\sstyle\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1)
              || regexp_extract(tag, '(?is)\sstyle\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2) END AS style
    FROM r
),
v AS (
    SELECT *, CASE WHEN regexp_matches(style, 'left: (\d+)%')
        THEN CAST(regexp_extract(style, 'left: (\d+)%', 1) AS DOUBLE) END AS val
    FROM s
)
SELECT site, run_id,
    CASE WHEN e_status = 200 AND val IS NOT NULL THEN [val] ELSE [0.0] END AS zones,
    coalesce(e_status = 200 AND val IS NOT NULL, false) AS parse_ok
FROM v
