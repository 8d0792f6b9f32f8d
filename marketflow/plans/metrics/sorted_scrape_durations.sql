-- The durations whose quantiles approx_scrape_duration_quantiles estimates.
-- uses: scrapes
SELECT kind, epoch_us(ts) // 600000000 AS window_no, list(duration_s ORDER BY duration_s) AS durations
FROM scrapes JOIN scrape_targets USING (instance)
WHERE duration_s IS NOT NULL
GROUP BY ALL
