-- uses: item_records, stop_list
SELECT partition_no AS source_partition, offset_no AS source_offset, product_id, NULL::VARCHAR AS record_key,
    '0000000002' AS header_hex, body
FROM item_records ANTI JOIN stop_list USING (product_id)
