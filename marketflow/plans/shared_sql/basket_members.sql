-- The distinct products under each order id.
-- uses: order_lines
SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL
