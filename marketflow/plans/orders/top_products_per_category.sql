-- uses: order_lines
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product_id)::INTEGER AS rank,
    product_id, count(*) AS units, count(DISTINCT customer_id) AS buyers,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM order_lines
WHERE product_id IS NOT NULL AND category IS NOT NULL
GROUP BY category, product_id
QUALIFY rank <= 10
