-- uses: order_lines
WITH lines AS (
    SELECT customer_id, product_id, weight, sent_at < '2025-06-01' AS past
    FROM order_lines
    WHERE product_id IS NOT NULL AND sent_at IS NOT NULL
), judged AS (
    SELECT customer_id FROM lines GROUP BY ALL HAVING count(DISTINCT past) = 2
), best_sellers AS (
    SELECT product_id FROM lines WHERE past GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 3
), offered AS (
    SELECT 'weighted' AS method, customer_id, product_id FROM lines WHERE past GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(weight) DESC, product_id) <= 3
    UNION ALL
    SELECT 'plain', customer_id, product_id FROM lines WHERE past GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) <= 3
    UNION ALL
    SELECT 'popular', customer_id, product_id FROM judged, best_sellers
), outcomes AS (
    SELECT method, customer_id, hit
    FROM offered JOIN judged USING (customer_id)
    LEFT JOIN (SELECT DISTINCT customer_id, product_id, true AS hit FROM lines WHERE NOT past)
        USING (customer_id, product_id)
)
SELECT method, count(DISTINCT customer_id) AS users, count(customer_id) AS offers, count(hit) AS hits,
    count(DISTINCT customer_id) FILTER (hit) AS users_hit, users_hit / nullif(users, 0) AS hit_rate
FROM (VALUES ('weighted'), ('plain'), ('popular')) AS methods(method) LEFT JOIN outcomes USING (method)
GROUP BY method
