-- The valid records of the items topic that name a product.
-- uses: triaged
SELECT *
FROM (
    SELECT partition_no, offset_no, record_ts, body,
        unnest(from_json(try_cast(body AS JSON), '{
            "product_id": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR", "category": "VARCHAR",
            "store_id": "VARCHAR", "tags": ["VARCHAR"], "price": {"amount": "DOUBLE", "currency": "VARCHAR"},
            "stock": {"available": "BIGINT", "reserved": "BIGINT"}}'), recursive := true)
    FROM triaged
    WHERE topic = 'items' AND status = 'valid'
)
WHERE product_id IS NOT NULL
