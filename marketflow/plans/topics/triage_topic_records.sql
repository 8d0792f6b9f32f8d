-- uses: triaged
SELECT topic, partition_no, offset_no, status, schema_id, try(decode(record_key)) AS key_text, body
FROM triaged
