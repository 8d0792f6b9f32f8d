-- uses: item_records, stop_list
WITH effective AS (
    SELECT product_id, to_timestamp((epoch_us(blocked_at) + 9999999) // 10000000 * 10) AS since FROM stop_list
)
SELECT partition_no, offset_no, record_ts, product_id,
    CASE WHEN since <= record_ts THEN 'blocked' ELSE 'forwarded' END AS verdict,
    CASE WHEN since <= record_ts THEN since END AS blocked_since
FROM item_records LEFT JOIN effective USING (product_id)
