WITH items AS (
    SELECT l_orderkey AS o_orderkey,
        list(p_partkey::VARCHAR ORDER BY l_linenumber NULLS LAST, l_partkey) AS product_ids,
        list(p_name ORDER BY l_linenumber NULLS LAST, l_partkey) AS names
    FROM lineitem JOIN part ON l_partkey = p_partkey
    GROUP BY ALL
)
SELECT o_orderkey::VARCHAR AS order_id, o_custkey::VARCHAR AS customer_id,
    CASE o_orderstatus WHEN 'F' THEN 'Completed' WHEN 'P' THEN 'Pending' WHEN 'O' THEN 'Cancelled' END AS state,
    strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
    strftime(o_orderdate, '%Y-%m-%d %H:%M:%S') AS order_date,
    coalesce(product_ids, []) AS product_ids, coalesce(names, []) AS names,
    o_orderkey::VARCHAR AS record_key, '0000000003' AS header_hex
FROM orders LEFT JOIN items USING (o_orderkey)
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
