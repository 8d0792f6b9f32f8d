-- Every token of every searchable field of the item records that are not blocked.
-- uses: item_records, stop_list
WITH versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY record_ts DESC, partition_no DESC, offset_no DESC) AS age
    FROM item_records ANTI JOIN stop_list USING (product_id)
)
SELECT * EXCLUDE (text), unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:\.\p{N}+)*')) AS term
FROM (
    SELECT partition_no, offset_no, product_id, age, unnest(['name', 'description', 'tags']) AS field,
        unnest([name, description, array_to_string(tags, ' ')]) AS text
    FROM versions
)
