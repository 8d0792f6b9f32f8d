-- Every ordered pair of products that share a basket.
-- uses: basket_members, product_supports
WITH members AS (SELECT * FROM basket_members JOIN product_supports USING (product_id))
SELECT a.product_id, b.product_id AS partner_id, a.support, b.support AS partner_support, count(*) AS baskets
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
