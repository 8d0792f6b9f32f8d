-- uses: product_pairs
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, partner_id)::INTEGER AS rank,
    partner_id, baskets, baskets / (support + partner_support - baskets) AS jaccard
FROM product_pairs
QUALIFY rank <= 5
