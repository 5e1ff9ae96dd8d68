-- Link resolution here covers absolute, scheme-relative, root-relative and
-- path-relative links with up to three '..' segments.
WITH p AS (SELECT * FROM {gym_runs} g WHERE scraper = 'framed'),
l AS (SELECT * FROM {latest_responses} x WHERE method = 'GET'),
page AS (
    SELECT p.site, p.run_id, p.url, l.status_code AS p_status,
        regexp_replace(l.body, '(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)', '', 'g') AS visible
    FROM p LEFT JOIN l ON l.run_id = p.run_id AND l.url = p.url
),
src AS (
    SELECT *,
        CASE WHEN regexp_matches(visible, '(?is)<iframe\b[^>]*?\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
            THEN regexp_extract(visible, '(?is)<iframe\b[^>]*?\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
              || regexp_extract(visible, '(?is)<iframe\b[^>]*?\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
              || regexp_extract(visible, '(?is)<iframe\b[^>]*?\ssrc\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3)
        END AS ref,
        regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*)://', 1) AS scheme,
        regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)', 1) AS origin,
        regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS base_path
    FROM page
),
joined AS (
    SELECT *,
        CASE WHEN ref IS NULL THEN NULL
             WHEN regexp_matches(ref, '^[a-zA-Z][a-zA-Z0-9+.-]*://') THEN ref
             WHEN starts_with(ref, '//') THEN scheme || ':' || ref
             WHEN starts_with(ref, '/') THEN origin || ref
             ELSE origin || regexp_replace(base_path, '[^/]*$', '') || ref END AS raw_url
    FROM src
),
parts AS (
    SELECT *, regexp_extract(raw_url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)', 1) AS o,
        regexp_extract(raw_url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(raw_url, '^[^?#]*(.*)$', 1) AS tail
    FROM joined
),
clean AS (
    SELECT *, o || regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(path, '/\./', '/', 'g'),
        '/[^/]+/\.\.(/|$)', '/'), '/[^/]+/\.\.(/|$)', '/'), '/[^/]+/\.\.(/|$)', '/'),
        '^/\.\.(/|$)', '/') || tail AS frame_url
    FROM parts
),
framed AS (
    SELECT c.site, c.run_id, c.p_status, c.frame_url, f.status_code AS f_status,
        CASE WHEN regexp_matches(f.body, 'left: (\d+)%') THEN CAST(regexp_extract(f.body, 'left: (\d+)%', 1) AS DOUBLE) END AS val
    FROM clean c LEFT JOIN l f ON f.run_id = c.run_id AND f.url = c.frame_url
)
SELECT site, run_id,
    CASE WHEN p_status = 200 AND frame_url IS NOT NULL AND f_status = 200 AND val IS NOT NULL THEN [val] ELSE [0.0] END AS zones,
    coalesce(p_status = 200 AND frame_url IS NOT NULL AND f_status = 200 AND val IS NOT NULL, false) AS parse_ok
FROM framed
