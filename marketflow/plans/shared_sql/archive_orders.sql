-- The archive's lines that are not blank, parsed after giving all strings double quotes.
WITH requoted AS (
    SELECT line_id, try_cast(array_to_string([
        CASE WHEN piece[1] = '''' AND len(piece) > 1
            THEN '"' || coalesce(array_to_string([
                CASE unit WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE unit END
                FOR unit IN regexp_extract_all(piece[2:-2], '\\.|"|[^\\"]+')], ''), '') || '"'
            ELSE piece
        END
        FOR piece IN regexp_extract_all(line_text, '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^''"]+|.')
    ], '') AS JSON) AS document
    FROM archive_lines
    WHERE regexp_matches(line_text, '\S')
)
SELECT line_id, json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS readable,
    unnest(from_json(document, '{
        "order_id": "VARCHAR", "customer_id": "VARCHAR", "email": "VARCHAR", "order_date": "VARCHAR",
        "state": "VARCHAR", "timestamp": "VARCHAR",
        "items": [{"product_id": "VARCHAR", "name": "VARCHAR", "sku": "VARCHAR", "brand": "VARCHAR",
            "category": "VARCHAR", "index": "VARCHAR", "store_id": "VARCHAR", "description": "VARCHAR"}]}'))
FROM requoted
