-- uses: order_records, search_records
SELECT placed.partition_no, placed.offset_no, order_id, customer_id, placed.record_ts AS ordered_at,
    count(query) AS searches,
    last(query ORDER BY searched.record_ts, searched.partition_no, searched.offset_no) AS query,
    max(searched.record_ts) AS searched_at
FROM order_records AS placed
LEFT JOIN search_records AS searched ON type = 'search' AND user_id = customer_id
    AND searched.record_ts BETWEEN placed.record_ts - INTERVAL 1 HOUR AND placed.record_ts
GROUP BY placed.partition_no, placed.offset_no, order_id, customer_id, placed.record_ts
