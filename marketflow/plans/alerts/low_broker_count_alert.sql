-- Steps through the minutes one by one.
-- uses: current_values
WITH RECURSIVE counts AS (
    SELECT job, tick, count(*)::INTEGER AS brokers
    FROM current_values
    WHERE metric = 'kafka_server_replicamanager_leadercount'
    GROUP BY ALL
), minutes AS (
    SELECT unnest(generate_series((epoch_us(min(ts)) + 59999999) // 60000000, epoch_us(max(ts)) // 60000000)) AS minute
    FROM metric_samples
), grid AS (
    SELECT job, minute
    FROM (SELECT DISTINCT job FROM metric_samples WHERE metric = 'kafka_server_replicamanager_leadercount'), minutes
), evaluations AS (
    SELECT grid.job, minute, arg_max(brokers, tick) AS brokers
    FROM grid
    LEFT JOIN counts ON counts.job = grid.job AND tick <= minute * 60000000 AND tick > (minute - 30) * 60000000
    GROUP BY ALL
), walk(job, minute, brokers, state, since) AS (
    SELECT job, min(minute) - 1, NULL::INTEGER, 'start', NULL::BIGINT FROM evaluations GROUP BY job
    UNION ALL
    SELECT now.job, now.minute, now.brokers,
        CASE
            WHEN now.brokers IS NULL THEN 'nodata'
            WHEN now.brokers < 3 AND state IN ('pending', 'firing') THEN 'firing'
            WHEN now.brokers < 3 THEN 'pending'
            WHEN state = 'firing' AND walk.brokers < 3 THEN 'firing'
            ELSE 'inactive'
        END,
        CASE WHEN state IN ('pending', 'firing') THEN since ELSE now.minute END
    FROM walk JOIN evaluations AS now ON now.job = walk.job AND now.minute = walk.minute + 1
)
SELECT job, to_timestamp(minute * 60) AS ts, brokers AS live_brokers, state,
    CASE WHEN state IN ('pending', 'firing') THEN to_timestamp(since * 60) END AS active_since
FROM walk
WHERE state <> 'start'
