WITH delivered AS (
    SELECT topic, partition_no, offset_no, record_ts, octet_length(record_value) AS bytes, count(*) AS deliveries
    FROM topic_records
    GROUP BY ALL
), compared AS (
    SELECT *, offset_no - lag(offset_no) OVER in_order > 1 AS after_gap, record_ts < max(record_ts) OVER in_order AS late
    FROM delivered
    WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT topic, partition_no, count(*) AS records, (sum(deliveries) - count(*))::BIGINT AS redeliveries,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (after_gap) AS gaps, count(*) FILTER (late) AS late_records,
    count(*) FILTER (bytes IS NULL) AS tombstones, coalesce(sum(bytes), 0)::BIGINT AS value_bytes
FROM compared
GROUP BY ALL
