-- uses: rates
SELECT job, topic, ts, sum(rate) AS messages_per_s, count(DISTINCT instance)::INTEGER AS instances
FROM rates
WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' AND seconds = 300 AND topic <> ''
GROUP BY ALL
