-- The number of baskets that hold each product.
-- uses: basket_members
SELECT product_id, count(*) AS support FROM basket_members GROUP BY ALL
