WITH b AS (
    SELECT site, run_id, CASE WHEN json_valid(c_body) THEN c_body END AS doc
    FROM {crowd_pairs} cp WHERE c_status = 200
),
j AS (
    SELECT site, run_id,
        doc IS NOT NULL AND json_type(doc) = 'OBJECT' AS is_object,
        CASE WHEN json_type(doc) = 'OBJECT' THEN
            coalesce(json_extract_string(doc, '$.percent'), json_extract_string(doc, '$.level')) END AS level_text,
        CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc, '$.queue') END AS queue_text
    FROM b
),
v AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(level_text), '[+-]?\d+') THEN CAST(trim(level_text) AS BIGINT) END AS lv,
        CASE WHEN regexp_full_match(trim(queue_text), '[+-]?\d+') THEN CAST(trim(queue_text) AS BIGINT) END AS qv
    FROM j
),
o AS (
    SELECT *, coalesce(is_object AND (level_text IS NULL OR lv IS NOT NULL), false) AS ok
    FROM v
)
SELECT site, run_id,
    CASE WHEN ok THEN [CAST(coalesce(lv, 0) AS DOUBLE) + CASE WHEN qv > 0 THEN qv / 10.0 ELSE 0.0 END]
         ELSE [0.0] END AS zones,
    ok AS parse_ok
FROM o
