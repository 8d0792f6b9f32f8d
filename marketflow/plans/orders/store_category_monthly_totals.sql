-- uses: order_lines
SELECT CASE grouping(month, store_id, category) WHEN 0 THEN 'category' WHEN 1 THEN 'store' WHEN 3 THEN 'month'
        ELSE 'total' END AS level,
    month, store_id, category, count(*) AS units, count(*) FILTER (state = 'Cancelled') AS cancelled_units,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', sent_at)::DATE AS month FROM order_lines WHERE sent_at IS NOT NULL)
GROUP BY ROLLUP (month, store_id, category)
HAVING count(*) > 0
