-- The search requests with their tokens.
SELECT *, regexp_extract_all(lower(coalesce(query, '')), '[\p{L}\p{N}]+(?:\.\p{N}+)*') AS terms,
    array_to_string(terms, ' ') AS query_text
FROM api_requests
WHERE command = 'search'
