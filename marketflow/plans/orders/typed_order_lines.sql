-- uses: order_lines
SELECT order_id, customer_id, email, order_date, state, sent_at AT TIME ZONE 'UTC' AS "timestamp",
    position::INTEGER AS position, weight::INTEGER AS weight, product_no AS product_id,
    name, sku, brand, category, "index", store_id, description
FROM order_lines
