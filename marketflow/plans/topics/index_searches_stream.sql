-- uses: search_records
SELECT doc_id, record_ts AS record_time, type, user_id, query, "timestamp"
FROM search_records
