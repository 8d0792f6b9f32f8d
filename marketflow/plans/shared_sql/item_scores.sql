-- The score of every unblocked item record for every request that it matches, overall and by name alone.
-- uses: item_tokens, search_requests
WITH postings AS (
    SELECT field, term, partition_no, offset_no, product_id, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY field, partition_no, offset_no) AS dl,
        count(*) OVER (PARTITION BY field, term) AS df,
        count(DISTINCT (partition_no, offset_no)) OVER (PARTITION BY field) AS doc_count,
        sum(count(*)) OVER (PARTITION BY field) / doc_count AS avgdl,
        ln(1 + (doc_count - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS idf
    FROM item_tokens
    GROUP BY field, term, partition_no, offset_no, product_id
), by_field AS (
    SELECT request_id, partition_no, offset_no, product_id, field,
        sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS points
    FROM (SELECT request_id, unnest(terms) AS term FROM search_requests) JOIN postings USING (term)
    GROUP BY ALL
)
SELECT request_id, partition_no, offset_no, product_id,
    max(points * CASE field WHEN 'name' THEN 3 ELSE 1 END) AS best_score, max(points) FILTER (field = 'name') AS name_score
FROM by_field
GROUP BY ALL
