-- One row per line; product_no is the product id as an integer.
-- uses: dated_orders
SELECT *, CASE WHEN regexp_full_match(product_id, ' *[+-]?\d+ *') THEN try_cast(product_id AS INTEGER) END AS product_no
FROM (
    SELECT * EXCLUDE (items), len(items) AS weight, generate_subscripts(items, 1) AS position,
        unnest(items, recursive := true)
    FROM dated_orders
)
