-- uses: catalog_tokens, search_requests
WITH terms AS (
    SELECT term, count(DISTINCT entry_no) AS documents FROM catalog_tokens WHERE NOT blocked GROUP BY term
), words AS (
    SELECT word, count(*) AS searches
    FROM (SELECT unnest(list_distinct(terms)) AS word FROM search_requests)
    WHERE word NOT IN (SELECT term FROM terms)
    GROUP BY word
), pairs AS (
    -- DuckDB measures edits in bytes, so each pair is first spelled in an alphabet of single bytes.
    SELECT word, term, documents, list_distinct(string_split(word || term, '')) AS letters,
        array_to_string([chr(place::INTEGER) FOR place IN range(1, len(letters) + 1)], '') AS bytes,
        array_to_string(letters, '') AS alphabet,
        levenshtein(translate(word, alphabet, bytes), translate(term, alphabet, bytes))::INTEGER AS distance
    FROM words JOIN terms ON abs(length(word) - length(term)) <= 2
), best AS (
    SELECT word, term, distance, documents
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, documents DESC, term) = 1
)
SELECT word, searches, term AS suggestion, distance, documents
FROM words LEFT JOIN best USING (word)
