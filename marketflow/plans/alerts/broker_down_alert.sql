-- uses: scrapes
WITH ticks AS (
    SELECT to_timestamp(unnest(generate_series(
        (epoch_us(min(ts)) + 14999999) // 15000000, epoch_us(max(ts)) // 15000000)) * 15) AS tick
    FROM scrape_log
), grid AS (
    SELECT instance, job, tick FROM scrape_targets, ticks WHERE rule_set = 'broker'
), down AS (
    SELECT grid.*, epoch(tick) - 15 * row_number() OVER (PARTITION BY grid.instance ORDER BY tick) AS run
    FROM grid ASOF JOIN scrapes ON grid.instance = scrapes.instance AND tick >= ts
    WHERE failed AND ts > tick - INTERVAL 5 MINUTE
), timed AS (
    SELECT *, min(tick) OVER (PARTITION BY instance, run) AS active_since FROM down
)
SELECT instance, tick AS ts, job, 'KafkaBrokerDown' AS alertname, 'critical' AS severity,
    CASE WHEN tick >= active_since + INTERVAL 60 SECOND THEN 'firing' ELSE 'pending' END AS state,
    active_since, 'Kafka broker down (instance ' || instance || ')' AS summary
FROM timed
