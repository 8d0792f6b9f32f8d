-- uses: item_scores
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(best_score, 6) DESC, partition_no, offset_no)::INTEGER
        AS rank,
    partition_no AS source_partition, offset_no AS source_offset, product_id, best_score AS score
FROM item_scores
QUALIFY rank <= 10
