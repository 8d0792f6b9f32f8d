-- uses: search_records
WITH windowed AS (
    SELECT array_to_string(regexp_extract_all(lower(query), '[\p{L}\p{N}]+(?:\.\p{N}+)*'), ' ') AS query_text,
        to_timestamp((epoch_us(record_ts) // 21600000000 - unnest(range(4))) * 21600) AS window_start
    FROM search_records
    WHERE type = 'search'
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, query_text)::INTEGER AS rank,
    query_text, count(*) AS searches
FROM windowed
WHERE query_text <> ''
GROUP BY window_start, query_text
QUALIFY rank <= 10
