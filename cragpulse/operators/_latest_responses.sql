SELECT run_id, method, url, status_code, body, fetched_at, payload_id
FROM payloads
QUALIFY row_number() OVER (PARTITION BY run_id, method, url ORDER BY fetched_at DESC, payload_id DESC) = 1
