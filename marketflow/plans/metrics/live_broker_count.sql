-- uses: current_values
SELECT job, ts, count(*)::INTEGER AS live_brokers, ['red', 'amber', 'green'][least(count(*), 3)] AS band
FROM current_values
WHERE metric = 'kafka_server_replicamanager_leadercount'
GROUP BY job, ts
