-- Every token of every searchable field of the catalogue entries that have a product id.
-- uses: stop_list
SELECT entry_no, product_id IN (SELECT product_id FROM stop_list) AS blocked, field,
    unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:\.\p{N}+)*')) AS term
FROM (
    SELECT entry_no, product_id, unnest(['name', 'description', 'tags']) AS field,
        unnest([name, description, array_to_string(tags, ' ')]) AS text
    FROM catalog_entries
    WHERE product_id IS NOT NULL
)
