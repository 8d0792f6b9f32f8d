-- uses: order_records
WITH moves AS (
    SELECT lag(coalesce(state, '(none)'), 1, '(new)') OVER in_order AS from_state, coalesce(state, '(none)') AS to_state,
        (epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER in_order) / 1e6 AS seconds
    FROM order_records
    WINDOW in_order AS (PARTITION BY order_id, customer_id ORDER BY record_ts, partition_no, offset_no)
)
SELECT from_state, to_state, count(*) AS moves, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM moves
GROUP BY ALL
