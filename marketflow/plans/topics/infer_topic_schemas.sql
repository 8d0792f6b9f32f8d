-- uses: json_nodes
SELECT topic, path, found AS json_type, count(DISTINCT doc_id) AS records,
    min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM json_nodes
GROUP BY ALL
