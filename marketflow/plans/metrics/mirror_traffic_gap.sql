-- uses: samples
WITH steps AS (
    SELECT *, lag(value, 1, value) OVER (PARTITION BY job, instance, labels ORDER BY ts) AS previous,
        CASE WHEN value < previous THEN value ELSE value - previous END AS growth
    FROM samples
    WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' AND topic <> '' AND value IS NOT NULL
)
SELECT site, topic, sum(growth) FILTER (kind = 'main') AS main_messages,
    sum(growth) FILTER (kind = 'mirror') AS mirror_messages,
    coalesce(main_messages, 0) - coalesce(mirror_messages, 0) AS gap
FROM steps JOIN scrape_targets USING (instance)
WHERE kind IN ('main', 'mirror')
GROUP BY site, topic
