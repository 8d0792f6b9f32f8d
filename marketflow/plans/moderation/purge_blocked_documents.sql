-- uses: stop_list
SELECT store_id, count(*) AS documents_before, count(*) FILTER (blocked_at IS NULL) AS documents_left,
    count(DISTINCT product_id) FILTER (blocked_at IS NOT NULL) AS products_removed
FROM catalog_entries LEFT JOIN stop_list USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
