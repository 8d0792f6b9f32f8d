-- uses: scrapes
WITH followed AS (
    SELECT *, min(ts) FILTER (NOT failed) OVER (PARTITION BY instance ORDER BY ts DESC) AS recovered_at FROM scrapes
)
SELECT instance, min(ts) AS started_at, job, count(*) AS failed_scrapes, recovered_at,
    (epoch_us(recovered_at) - epoch_us(min(ts))) / 1e6 AS seconds
FROM followed JOIN scrape_targets USING (instance)
WHERE failed AND rule_set = 'broker'
GROUP BY instance, job, recovered_at
