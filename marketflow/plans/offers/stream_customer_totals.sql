-- uses: order_records
SELECT customer_id, count(*) AS orders, sum(len(items))::BIGINT AS lines_bought,
    sum(len(items) * len(items))::BIGINT AS items_purchased, max(record_ts) AS last_order_at
FROM order_records
WHERE len(items) > 0
GROUP BY ALL
