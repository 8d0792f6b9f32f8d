-- The records of the framed topics, opened; defect is null for a decodable one.
-- uses: records
WITH headed AS (
    SELECT *,
        CASE WHEN octet_length(record_value) > 5 AND hex(record_value[1:1]) = '00'
            THEN ('0x' || hex(record_value[2:5]))::BIGINT END AS schema_id
    FROM records
    WHERE topic IN ('items', 'orders', 'client-search')
), opened AS (
    SELECT *, CASE WHEN schema_id IN (1, 2, 3, 4, 258) THEN try(decode(record_value[6:])) END AS body
    FROM headed
)
SELECT *,
    CASE
        WHEN record_value IS NULL THEN 'tombstone'
        WHEN octet_length(record_value) <= 5 THEN 'too_short'
        WHEN schema_id IS NULL THEN 'bad_magic'
        WHEN schema_id NOT IN (1, 2, 3, 4, 258) THEN 'unknown_schema'
        WHEN body IS NULL THEN 'bad_utf8'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    END AS defect
FROM opened
