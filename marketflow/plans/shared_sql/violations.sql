-- The places where decodable records break their schemas.
-- uses: frames, json_nodes
WITH declared AS (
    SELECT topic, expected, unnest(paths) AS path
    FROM (VALUES
        ('items', 'string', ['product_id', 'name', 'description', 'price.currency', 'category', 'brand', 'sku',
            'tags[]', 'specifications.weight', 'specifications.dimensions', 'specifications.battery_life',
            'specifications.water_resistance', 'created_at', 'updated_at', 'index', 'store_id']),
        ('items', 'object', ['price', 'stock', 'specifications']),
        ('items', 'array', ['tags']),
        ('items', 'number', ['price.amount']),
        ('items', 'integer', ['stock.available', 'stock.reserved']),
        ('orders', 'string', ['order_id', 'customer_id', 'email', 'order_date', 'state', 'timestamp',
            'items[].product_id', 'items[].name', 'items[].sku', 'items[].brand', 'items[].category',
            'items[].index', 'items[].store_id', 'items[].description']),
        ('orders', 'object', ['items[]']),
        ('orders', 'array', ['items']),
        ('client-search', 'string', ['type', 'user_id', 'query', 'timestamp'])
    ) AS fields(topic, expected, paths)
), required AS (
    SELECT 'orders' AS topic, unnest(['order_id', 'customer_id', 'timestamp']) AS path
    UNION ALL
    SELECT 'client-search', unnest(['type', 'user_id', 'query', 'timestamp'])
)
SELECT doc_id, place AS path, expected, found
FROM json_nodes JOIN declared USING (topic, path)
WHERE found <> expected AND NOT (expected = 'integer' AND found = 'number' AND whole)
UNION ALL
SELECT doc_id, path, 'string', 'missing'
FROM frames JOIN required USING (topic) ANTI JOIN json_nodes USING (doc_id, path)
WHERE defect IS NULL
