-- uses: offer_records
SELECT doc_id, source, coalesce(array_to_string(list_sort(json_keys(document)), ','), '') AS field_names,
    user_id, product_id
FROM offer_records
