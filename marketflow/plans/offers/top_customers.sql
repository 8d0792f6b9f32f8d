-- uses: order_lines
WITH totals AS (SELECT customer_id, sum(weight)::BIGINT AS items_purchased FROM order_lines GROUP BY ALL)
SELECT row_number() OVER (ORDER BY items_purchased DESC, customer_id)::INTEGER AS position, *
FROM totals
QUALIFY position <= 5
