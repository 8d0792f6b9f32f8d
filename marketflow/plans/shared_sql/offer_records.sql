-- The records of the offers topic that hold a JSON object.
-- uses: records
WITH parsed AS (
    SELECT *, try(decode(record_value)) AS source, try_cast(try(decode(record_value)) AS JSON) AS document
    FROM records
    WHERE topic = 'recommendations'
)
SELECT *,
    CASE WHEN json_type(document, '$.user_id') = 'VARCHAR' THEN document ->> '$.user_id' END AS user_id,
    CASE WHEN json_type(document, '$.product_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND try_cast(document ->> '$.product_id' AS DOUBLE) % 1 = 0
        THEN try_cast(document ->> '$.product_id' AS BIGINT) END AS product_id
FROM parsed
WHERE json_type(document) = 'OBJECT'
