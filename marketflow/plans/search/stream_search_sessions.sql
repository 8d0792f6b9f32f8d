-- uses: search_records
WITH paused AS (
    SELECT *, row_number() OVER in_order AS search_no,
        epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER in_order > 1800000000 AS opens
    FROM search_records
    WHERE type = 'search'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY record_ts, partition_no, offset_no)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY search_no) AS session_no FROM paused
)
SELECT user_id, min(record_ts) AS started_at, max(record_ts) AS ended_at, count(*) AS searches,
    arg_min(query, search_no) AS first_query, arg_max(query, search_no) AS last_query
FROM numbered
GROUP BY user_id, session_no
