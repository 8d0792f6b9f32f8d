-- uses: product_pairs
WITH RECURSIVE nodes AS (
    SELECT product_id, sum(baskets)::BIGINT AS strength, count(*) OVER () AS n FROM product_pairs GROUP BY product_id
), scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, partner_id, 0.15::DOUBLE / n + 0.85 * sum(score * baskets / strength)
    FROM scores JOIN nodes USING (product_id) JOIN product_pairs USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, partner_id, n
)
SELECT product_id, strength, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20
