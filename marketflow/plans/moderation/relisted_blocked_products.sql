-- uses: stop_list
WITH listings AS (
    SELECT product_id, lower(regexp_replace(sku, '^ +| +$', '', 'g')) AS sku_key, store_id,
        product_id IN (SELECT product_id FROM stop_list) AS blocked
    FROM catalog_entries
    WHERE product_id IS NOT NULL AND sku_key <> ''
)
SELECT listed.product_id, sku_key, min(banned.product_id) AS blocked_product_id,
    count(DISTINCT banned.product_id) AS blocked_products,
    coalesce(bool_or(listed.store_id = banned.store_id), false) AS same_store
FROM listings AS listed JOIN listings AS banned USING (sku_key)
WHERE banned.blocked AND NOT listed.blocked
GROUP BY ALL
