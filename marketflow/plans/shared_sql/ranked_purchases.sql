-- Each user's products, counted and ranked in both ways.
-- uses: order_lines
SELECT customer_id AS user_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY sum(weight) DESC, product_no NULLS FIRST)::INTEGER AS rank,
    product_no AS product_id, sum(weight)::BIGINT AS product_cnt, count(*) AS line_cnt,
    row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_no NULLS FIRST)::INTEGER AS plain_rank
FROM order_lines
GROUP BY customer_id, product_no
