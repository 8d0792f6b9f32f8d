-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT product_id, partner_id
    FROM product_pairs
    WHERE baskets >= 2 AND baskets * 20 >= greatest(support, partner_support)
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM product_supports
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS links
FROM reached
GROUP BY product_id
