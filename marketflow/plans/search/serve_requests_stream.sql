-- uses: item_scores, offer_matches
WITH item_hits AS (
    SELECT request_id, unnest(['search', 'name']) AS kind, unnest([best_score, name_score]) AS score,
        partition_no, offset_no, product_id
    FROM item_scores
), hits AS (
    SELECT request_id, kind, product_id, score,
        row_number() OVER (PARTITION BY request_id, kind ORDER BY round(score, 6) DESC, partition_no, offset_no) AS rank
    FROM item_hits
    WHERE score > 0
    QUALIFY rank <= 10
    UNION ALL
    SELECT request_id, 'recommend', product_id::VARCHAR, score, rank FROM offer_matches
), asked AS (
    SELECT request_id,
        unnest(CASE command WHEN 'search' THEN ['search', 'name'] WHEN 'recommend' THEN ['recommend'] END) AS kind
    FROM api_requests
)
SELECT request_id, kind, coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS product_ids,
    max(score) AS max_score
FROM asked LEFT JOIN hits USING (request_id, kind)
GROUP BY request_id, kind
