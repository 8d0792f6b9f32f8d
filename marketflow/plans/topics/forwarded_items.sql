-- The documents of index_filtered_items_stream, less the id and time that each run gives them anew.
-- uses: item_records, stop_list
SELECT product_id, name, description, category, tags, amount, available, body ->> '$.specifications.weight' AS weight
FROM item_records ANTI JOIN stop_list USING (product_id)
