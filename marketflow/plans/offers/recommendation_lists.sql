-- uses: ranked_purchases
SELECT user_id, list(product_id ORDER BY product_cnt DESC, product_id DESC NULLS LAST) AS product_ids
FROM ranked_purchases
WHERE rank <= 3
GROUP BY ALL
