-- All orders, with the UTC time they were sent; null where it is unreadable.
SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            "timestamp" || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
            AS TIMESTAMPTZ)))
    END AS sent_at
FROM customer_orders
