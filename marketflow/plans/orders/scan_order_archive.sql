-- uses: archive_orders
SELECT * EXCLUDE (items), len(items)::INTEGER AS line_count, [item.name FOR item IN items] AS item_names
FROM archive_orders
