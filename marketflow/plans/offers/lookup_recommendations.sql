-- uses: offer_records
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY record_ts, partition_no, offset_no)::INTEGER AS position,
    doc_id, offer_records.user_id, product_id
FROM api_requests JOIN offer_records ON lower(api_requests.user_id) = lower(offer_records.user_id)
WHERE command = 'recommend'
QUALIFY position <= 10
