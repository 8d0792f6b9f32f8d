-- uses: records
SELECT topic, to_timestamp(epoch_us(record_ts) // 3600000000 * 3600) AS window_start, count(*) AS records,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM records
GROUP BY ALL
