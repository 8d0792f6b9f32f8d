-- uses: ranked_purchases
SELECT user_id, plain_rank AS rank, product_id, line_cnt AS product_cnt FROM ranked_purchases WHERE plain_rank <= 3
