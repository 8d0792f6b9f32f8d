-- uses: samples
WITH picked AS (
    SELECT *, unnest([
        CASE WHEN metric = 'kafka_server_brokertopicmetrics_messagesin_total'
            AND regexp_full_match(job, 'kafka-main.*') AND topic <> '' THEN 'main_topics' END,
        CASE WHEN metric = 'kafka_server_brokertopicmetrics_bytesin_total'
            AND topic IN ('orders', 'items') THEN 'shop_topics' END,
        CASE WHEN metric = 'kafka_server_brokertopicmetrics_bytesin_total' AND topic = '' THEN 'broker_totals' END,
        CASE WHEN metric = 'kafka_server_brokertopicmetrics_bytesout_total' AND value = 0 THEN 'idle' END,
        CASE WHEN metric = 'kafka_server_replicamanager_leadercount' AND value < 3 THEN 'few_leaders' END
    ]) AS selector
    FROM samples
    WHERE value IS NOT NULL
)
SELECT selector, job, instance, labels, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts
FROM picked
WHERE selector IS NOT NULL
GROUP BY ALL
