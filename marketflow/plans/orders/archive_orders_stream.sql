-- uses: order_records
SELECT partition_no, offset_no, order_id, customer_id, email, order_date, state, "timestamp",
    [item.product_id FOR item IN items] AS product_ids
FROM order_records
