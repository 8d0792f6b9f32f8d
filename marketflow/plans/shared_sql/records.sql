-- Each record of the log once.
SELECT DISTINCT *, concat_ws('+', topic, partition_no, offset_no) AS doc_id
FROM topic_records
