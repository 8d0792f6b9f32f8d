-- uses: order_lines
SELECT customer_id, row_number() OVER (ORDER BY sum(weight) DESC, customer_id) AS position,
    sum(weight)::BIGINT AS items_purchased, try_cast(sum(weight) AS INTEGER) AS items_purchased_int,
    count(*) AS lines_bought
FROM order_lines
GROUP BY customer_id
