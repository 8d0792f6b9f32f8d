-- uses: item_tokens, search_requests
WITH postings AS (
    SELECT field, term, product_id, count(*) AS tf, sum(count(*)) OVER (PARTITION BY field, product_id) AS dl,
        count(*) OVER (PARTITION BY field, term) AS df,
        count(DISTINCT product_id) OVER (PARTITION BY field) AS doc_count,
        sum(count(*)) OVER (PARTITION BY field) / doc_count AS avgdl,
        CASE field WHEN 'name' THEN 3 ELSE 1 END * ln(1 + (doc_count - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS scale
    FROM item_tokens
    WHERE age = 1
    GROUP BY field, term, product_id
), by_field AS (
    SELECT request_id, product_id, field, sum(scale * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS points
    FROM (SELECT request_id, unnest(terms) AS term FROM search_requests) JOIN postings USING (term)
    GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(max(points), 6) DESC, product_id)::INTEGER AS rank,
    product_id, max(points) AS score
FROM by_field
GROUP BY request_id, product_id
QUALIFY rank <= 10
