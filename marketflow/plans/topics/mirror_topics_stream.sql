-- uses: records
SELECT topic, partition_no AS source_partition, offset_no AS source_offset, record_ts, hex(record_key) AS key_hex,
    octet_length(record_value)::INTEGER AS value_bytes, sha256(record_value) AS value_sha256
FROM records
WHERE topic IN ('items', 'client-search', 'filtered-items', 'orders', 'recommendations', 'analytic-topic')
