-- uses: order_records
SELECT doc_id, record_ts AS record_time, order_id, customer_id, email, order_date, state, "timestamp",
    len(items)::INTEGER AS line_count, [item.name FOR item IN items] AS item_names
FROM order_records
