-- uses: order_lines
WITH judged AS (
    SELECT store_id, product_id,
        CASE
            WHEN product_id IS NULL THEN 'no_id'
            WHEN product_id NOT IN (SELECT product_id FROM catalog_entries WHERE product_id IS NOT NULL)
                THEN 'unknown_product'
            WHEN to_json([product_id, name, sku, brand, category, "index", store_id, description]) IN (
                SELECT to_json([product_id, name, sku, brand, category, "index", store_id, description])
                FROM catalog_entries) THEN 'match'
            ELSE 'differs'
        END AS status
    FROM order_lines
)
SELECT store_id, status, count(*) AS order_lines, count(DISTINCT product_id) AS products
FROM judged
GROUP BY ALL
