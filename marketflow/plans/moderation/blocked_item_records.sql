-- uses: item_records, stop_list
SELECT partition_no, offset_no, record_ts, product_id, name, store_id
FROM item_records SEMI JOIN stop_list USING (product_id)
