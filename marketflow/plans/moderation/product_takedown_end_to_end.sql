-- uses: item_records, item_tokens, stop_list
WITH effective AS (
    SELECT product_id, to_timestamp((epoch_us(blocked_at) + 9999999) // 10000000 * 10) AS blocked_since FROM stop_list
), judged AS (
    SELECT product_id, blocked_since, record_ts, coalesce(record_ts >= blocked_since, false) AS is_held
    FROM item_records LEFT JOIN effective USING (product_id)
), indexed AS (
    SELECT product_id, count(DISTINCT term) AS terms FROM item_tokens GROUP BY product_id
)
SELECT product_id, blocked_since, count(*) FILTER (NOT is_held) AS forwarded, count(*) FILTER (is_held) AS held,
    (epoch_us(blocked_since) - epoch_us(min(record_ts) FILTER (NOT is_held))) / 1e6 AS exposed_seconds,
    count(*) FILTER (blocked_since IS NULL) AS documents_left, coalesce(terms, 0) AS terms_left
FROM judged LEFT JOIN indexed USING (product_id)
GROUP BY product_id, blocked_since, terms
