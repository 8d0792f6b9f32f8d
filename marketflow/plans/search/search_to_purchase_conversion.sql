-- uses: search_requests, dated_orders
WITH waits AS (
    SELECT request_id, query_text, min(epoch_us(sent_at) - epoch_us(requested_at)) / 1e6 AS seconds
    FROM search_requests
    LEFT JOIN dated_orders ON customer_id = user_id AND epoch_us(sent_at) > epoch_us(requested_at)
        AND epoch_us(sent_at) <= epoch_us(requested_at) + 3600000000
    WHERE user_id IS NOT NULL AND len(terms) > 0
    GROUP BY ALL
)
SELECT query_text, count(*) AS searches, count(seconds) AS converted, count(seconds) / count(*) AS conversion_rate,
    avg(seconds) AS mean_seconds
FROM waits
GROUP BY ALL
