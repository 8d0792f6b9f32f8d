-- Every value below the top object of every record that holds one.
-- uses: frames, offer_records
WITH objects AS (
    SELECT doc_id, topic, record_ts, try_cast(body AS JSON) AS document FROM frames WHERE defect IS NULL
    UNION ALL
    SELECT doc_id, topic, record_ts, document FROM offer_records
)
SELECT doc_id, topic, record_ts,
    replace(node.fullkey[3:], '"', '') AS place,
    regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
    CASE node.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS found,
    try_cast(node.atom AS DOUBLE) % 1 = 0 AS whole
FROM objects, json_tree(document) AS node
WHERE node.fullkey <> '$'
