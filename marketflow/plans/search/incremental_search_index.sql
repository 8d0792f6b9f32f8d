-- uses: item_tokens
SELECT field, term, count(DISTINCT product_id) AS df, count(*) AS occurrences, min(product_id) AS min_product_id
FROM item_tokens
WHERE age = 1
GROUP BY ALL
