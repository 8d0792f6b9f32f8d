-- uses: archive_orders, order_records
WITH arrived AS (
    SELECT 'archive' AS source, order_id, customer_id, state, len(items) AS lines, "timestamp"
    FROM archive_orders
    WHERE readable
    UNION ALL
    SELECT 'table', order_id, customer_id, state, len(items), "timestamp" FROM customer_orders
    UNION ALL
    SELECT 'topic', order_id, customer_id, state, len(items), "timestamp" FROM order_records
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(
                "timestamp" || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
                AS TIMESTAMPTZ)
        END AS sent_at
    FROM arrived
)
SELECT order_id, customer_id, first(state ORDER BY sent_at DESC, state NULLS LAST) AS state,
    coalesce(first(lines ORDER BY sent_at DESC, timed.state NULLS LAST, lines DESC NULLS LAST), 0)::INTEGER AS line_count,
    max(sent_at) AS updated_at, min(sent_at) AS first_sent_at, count(DISTINCT (sent_at, timed.state)) AS versions,
    string_agg(DISTINCT source, ',' ORDER BY source) AS sources
FROM timed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY order_id, customer_id
