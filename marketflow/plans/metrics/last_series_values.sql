-- uses: samples
SELECT metric, job, instance, labels, max(ts) AS last_ts, arg_max_null(value, ts) AS last_value,
    max(ts) FILTER (value IS NOT NULL) AS last_good_ts, arg_max(value, ts) AS last_good_value,
    CASE WHEN last_good_value >= 80 THEN 'red' WHEN last_good_value < 80 THEN 'green' END AS band
FROM samples
WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 30 MINUTE
GROUP BY metric, job, instance, labels
