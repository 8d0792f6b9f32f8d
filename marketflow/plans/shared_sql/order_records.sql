-- The valid records of the orders topic.
-- uses: triaged
SELECT doc_id, partition_no, offset_no, record_ts,
    unnest(from_json(try_cast(body AS JSON), '{
        "order_id": "VARCHAR", "customer_id": "VARCHAR", "email": "VARCHAR", "order_date": "VARCHAR",
        "state": "VARCHAR", "timestamp": "VARCHAR", "items": [{"product_id": "VARCHAR", "name": "VARCHAR"}]}'))
FROM triaged
WHERE topic = 'orders' AND status = 'valid'
