-- uses: item_records
SELECT product_id, record_ts, partition_no, offset_no, name, category, amount, currency, available, store_id,
    min(record_ts) OVER (PARTITION BY product_id) AS first_seen
FROM item_records
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_ts DESC, partition_no DESC, offset_no DESC) = 1
