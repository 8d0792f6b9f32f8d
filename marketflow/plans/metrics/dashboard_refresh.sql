-- uses: current_values, rates
WITH points AS (
    SELECT job, 'brokers' AS panel, '' AS legend, ts, tick, 1::DOUBLE AS value
    FROM current_values WHERE metric = 'kafka_server_replicamanager_leadercount'
    UNION ALL
    SELECT job, 'memory', instance, ts, tick, value FROM current_values WHERE metric = 'jvm_memory_bytes_used'
    UNION ALL
    SELECT job, 'cpu', instance, ts, tick, rate FROM rates WHERE metric = 'process_cpu_seconds_total' AND seconds = 60
    UNION ALL
    SELECT job, 'gc', instance, ts, tick, rate FROM rates WHERE metric = 'jvm_gc_collection_seconds_sum' AND seconds = 300
    UNION ALL
    SELECT job, split_part(metric, '_', 4), topic, ts, tick, rate
    FROM rates
    WHERE regexp_full_match(metric, 'kafka_server_brokertopicmetrics_(messagesin|bytesin|bytesout)_total')
        AND seconds = 300 AND topic <> ''
)
SELECT job, panel, legend, ts, sum(value) AS value
FROM points, (SELECT max(ts) AS latest FROM metric_samples)
WHERE tick % 60000000 = 0 AND ts > latest - INTERVAL 30 MINUTE AND ts <= latest
GROUP BY ALL
