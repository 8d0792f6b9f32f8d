-- uses: rates
SELECT job, topic, ts, sum(rate) FILTER (metric LIKE '%bytesin_total') AS bytes_in_per_s,
    sum(rate) FILTER (metric LIKE '%bytesout_total') AS bytes_out_per_s
FROM rates
WHERE regexp_full_match(metric, 'kafka_server_brokertopicmetrics_bytes(in|out)_total') AND seconds = 300 AND topic <> ''
GROUP BY ALL
