-- uses: catalog_tokens, search_requests
WITH words AS (
    SELECT DISTINCT query_text, unnest(terms) AS term FROM search_requests
), matches AS (
    SELECT DISTINCT query_text, blocked FROM words JOIN (SELECT DISTINCT term, blocked FROM catalog_tokens) USING (term)
)
SELECT query_text, count(*) AS searches, count(DISTINCT user_id) AS users, max(requested_at) AS last_searched_at,
    query_text IN (SELECT query_text FROM matches) AS only_blocked
FROM search_requests
WHERE len(terms) > 0 AND query_text NOT IN (SELECT query_text FROM matches WHERE NOT blocked)
GROUP BY query_text
