-- The score of every catalogue entry for every request that it matches, overall and by name alone.
-- uses: catalog_postings, search_requests
WITH by_field AS (
    SELECT request_id, entry_no, field, sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT request_id, unnest(terms) AS term FROM search_requests) JOIN catalog_postings USING (term)
    GROUP BY ALL
)
SELECT request_id, entry_no, max(score * CASE field WHEN 'name' THEN 3 ELSE 1 END) AS best_score,
    max(score) FILTER (field = 'name') AS name_score
FROM by_field
GROUP BY ALL
