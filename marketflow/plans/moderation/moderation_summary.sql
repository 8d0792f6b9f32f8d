-- uses: item_records, stop_list
SELECT make_timestamp(epoch_us(triaged.record_ts))::DATE AS day,
    CASE
        WHEN triaged.status = 'tombstone' THEN 'tombstone'
        WHEN product_id IS NULL THEN 'quarantined'
        WHEN blocked_at IS NOT NULL THEN 'blocked'
        ELSE 'forwarded'
    END AS verdict,
    CASE WHEN triaged.status = 'valid' AND product_id IS NULL THEN 'missing_product_id' ELSE triaged.status END AS status,
    count(*) AS records, count(DISTINCT product_id) AS products
FROM triaged LEFT JOIN item_records USING (partition_no, offset_no) LEFT JOIN stop_list USING (product_id)
WHERE topic = 'items'
GROUP BY ALL
