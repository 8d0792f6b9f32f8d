-- uses: stop_list, order_lines
SELECT stop_list.product_id, blocked_at, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_id) FILTER (state = 'Completed') AS completed_orders,
    max(sent_at) AT TIME ZONE 'UTC' AS last_ordered_at
FROM stop_list
LEFT JOIN order_lines ON order_lines.product_id = stop_list.product_id AND epoch_us(sent_at) >= epoch_us(blocked_at)
GROUP BY ALL
