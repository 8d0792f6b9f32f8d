-- Each counter's rate over 60 seconds at every 15, and over 300 seconds at every 60.
-- uses: samples
WITH reached AS (
    SELECT *, unnest(range((micros + step - 1) // step * step, micros + seconds * 1000000, step)) AS tick
    FROM samples, (VALUES (60, 15000000), (300, 60000000)) AS grids(seconds, step)
    WHERE value IS NOT NULL AND regexp_matches(metric, '_(total|sum|count)$')
), stepped AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, labels, seconds, tick ORDER BY micros) AS previous
    FROM reached
), ranges AS (
    SELECT metric, job, instance, labels, pairs, topic, seconds, tick,
        arg_min(value, micros) AS first,
        arg_max(value, micros) - first + coalesce(sum(previous) FILTER (value < previous), 0) AS increase,
        count(*) FILTER (value < previous) AS resets,
        max(micros) - min(micros) AS span,
        span / (count(*) - 1) AS spacing,
        min(micros) - tick + seconds * 1000000 AS leading_gap,
        tick - max(micros) AS trailing_gap
    FROM stepped
    GROUP BY metric, job, instance, labels, pairs, topic, seconds, tick
    HAVING count(*) > 1
)
SELECT metric, job, instance, labels, pairs, topic, seconds, tick, to_timestamp(tick // 1000000) AS ts, resets,
    increase / span / seconds * (span
        + least(CASE WHEN leading_gap * 10 >= spacing * 11 THEN spacing / 2 ELSE leading_gap END,
            CASE WHEN increase > 0 AND first >= 0 THEN span * first / increase END)
        + CASE WHEN trailing_gap * 10 >= spacing * 11 THEN spacing / 2 ELSE trailing_gap END) AS rate
FROM ranges
