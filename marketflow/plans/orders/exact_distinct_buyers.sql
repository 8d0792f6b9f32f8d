-- What approx_distinct_buyers estimates.
-- uses: order_lines
SELECT category, period, count(*) AS units, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest([strftime(sent_at, '%Y-%m'), 'all']) AS period FROM order_lines)
WHERE category IS NOT NULL AND sent_at IS NOT NULL
GROUP BY ALL
