-- The counts of all searched words, of which approx_frequent_search_terms estimates the largest.
-- uses: search_requests
SELECT term, count(*) AS occurrences FROM (SELECT unnest(terms) AS term FROM search_requests) GROUP BY ALL
