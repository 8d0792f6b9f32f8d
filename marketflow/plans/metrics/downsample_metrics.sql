-- uses: samples
SELECT metric, job, instance, labels, to_timestamp(micros // 300000000 * 300) AS bucket_start, count(*) AS samples,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM samples
WHERE value IS NOT NULL
GROUP BY ALL
