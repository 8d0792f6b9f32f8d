-- uses: order_lines, stop_list
SELECT customer_id AS user_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_no)::INTEGER AS rank,
    product_no AS product_id, count(*) AS product_cnt
FROM order_lines ANTI JOIN stop_list USING (product_id)
WHERE state = 'Completed' AND product_no IS NOT NULL
GROUP BY customer_id, product_no
QUALIFY rank <= 3
