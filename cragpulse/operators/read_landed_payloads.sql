SELECT * FROM payloads QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) = 1
