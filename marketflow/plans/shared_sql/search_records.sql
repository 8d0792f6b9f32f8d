-- The valid records of the search log.
-- uses: triaged
SELECT doc_id, partition_no, offset_no, record_ts,
    unnest(from_json(try_cast(body AS JSON),
        '{"type": "VARCHAR", "user_id": "VARCHAR", "query": "VARCHAR", "timestamp": "VARCHAR"}'))
FROM triaged
WHERE topic = 'client-search' AND status = 'valid'
