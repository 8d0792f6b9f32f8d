-- uses: ranked_purchases
SELECT user_id, rank, product_id, product_cnt, line_cnt, plain_rank FROM ranked_purchases
