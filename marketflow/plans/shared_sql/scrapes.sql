-- Each scrape once, numbered per instance in time order.
SELECT *, http_status IS DISTINCT FROM 200 AS failed, row_number() OVER (PARTITION BY instance ORDER BY ts) AS scrape_no
FROM (SELECT DISTINCT * FROM scrape_log)
