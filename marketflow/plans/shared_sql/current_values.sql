-- Each series' current value at every multiple of 15 seconds.
-- uses: samples
WITH reached AS (
    SELECT *, unnest(range((micros + 14999999) // 15000000 * 15000000, micros + 300000000, 15000000)) AS tick
    FROM samples
)
SELECT metric, job, instance, pairs, tick, to_timestamp(tick // 1000000) AS ts, arg_max_null(value, micros) AS value
FROM reached
GROUP BY metric, job, instance, pairs, tick
HAVING arg_max_null(value, micros) IS NOT NULL
