-- uses: rates
SELECT job, instance, labels, ts, rate AS cpu_cores
FROM rates
WHERE metric = 'process_cpu_seconds_total' AND seconds = 60
