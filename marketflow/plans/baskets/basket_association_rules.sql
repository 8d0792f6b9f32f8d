-- uses: product_pairs
WITH pairs AS (
    SELECT * FROM product_pairs WHERE baskets >= 5
), rules AS (
    SELECT product_id AS given_1, NULL AS given_2, partner_id AS then_product, support AS given, baskets FROM pairs
    UNION ALL
    SELECT pairs.product_id, partner_id, third.product_id, pairs.baskets, count(*)
    FROM pairs
    JOIN basket_members AS first USING (product_id)
    JOIN basket_members AS second ON second.order_id = first.order_id AND second.product_id = partner_id
    JOIN basket_members AS third ON third.order_id = first.order_id
    WHERE pairs.product_id < partner_id AND third.product_id NOT IN (pairs.product_id, partner_id)
    GROUP BY ALL
)
SELECT given_1, given_2, then_product, baskets, baskets / given AS confidence,
    confidence / (support / (SELECT count(DISTINCT order_id) FROM basket_members)) AS lift
FROM rules JOIN product_supports ON product_id = then_product
WHERE baskets >= 5 AND baskets * 5 >= given
