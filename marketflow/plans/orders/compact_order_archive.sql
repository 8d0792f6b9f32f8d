-- uses: archive_orders
WITH kept AS (
    SELECT * EXCLUDE (line_id), count(*) AS copies FROM archive_orders WHERE readable GROUP BY ALL
)
SELECT
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            "timestamp" || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
            AS TIMESTAMPTZ)))::DATE
    END AS day,
    count(*) AS orders, sum(copies - 1)::BIGINT AS copies_removed, coalesce(sum(len(items)), 0)::BIGINT AS order_lines,
    count(DISTINCT customer_id) AS customers
FROM kept
GROUP BY ALL
