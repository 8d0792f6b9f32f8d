SELECT 'search' AS type, user_id, query,
    strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
    '0000000004' AS header_hex, NULL::VARCHAR AS record_key
FROM api_requests
WHERE command = 'search' AND user_id IS NOT NULL AND query IS NOT NULL
