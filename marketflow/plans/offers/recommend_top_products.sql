-- uses: ranked_purchases
SELECT user_id, rank, product_id, product_cnt FROM ranked_purchases WHERE rank <= 3
