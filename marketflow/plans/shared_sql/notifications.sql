-- The notifications, found by stepping through each name's flushes one by one. Times are microseconds.
WITH RECURSIVE alerts AS (
    SELECT alertname, epoch_us(starts_at) AS starts, coalesce(epoch_us(ends_at), 9000000000000000000) AS ends
    FROM raised_alerts
    WHERE ends > starts
), flushes(alertname, opened, flush, firing, resolved, reason, notified) AS (
    SELECT alertname, NULL::BIGINT, min(starts) - 1, 0::BIGINT, 0::BIGINT, NULL::VARCHAR, NULL::BIGINT
    FROM alerts
    GROUP BY alertname
    UNION ALL
    SELECT alertname, opened, due,
        count(*) FILTER (ends > due), count(*) FILTER (ends <= due),
        CASE
            WHEN due = opened + 15000000 THEN 'first'
            WHEN bool_or(ends <= due OR starts > previous) THEN 'changed'
            WHEN due - notified >= 600000000 THEN 'repeat'
        END AS why,
        CASE WHEN why IS NULL THEN notified ELSE due END
    FROM (
        SELECT alertname, flush AS previous, notified,
            CASE WHEN firing > 0 THEN opened ELSE min(starts) FILTER (starts > flush) END AS opened,
            CASE WHEN firing > 0 THEN flush + 360000000 ELSE min(starts) FILTER (starts > flush) + 15000000 END AS due
        FROM flushes JOIN alerts USING (alertname)
        GROUP BY alertname, flush, notified, firing, flushes.opened
    ) JOIN alerts USING (alertname)
    WHERE starts <= due AND ends > previous
        AND due <= (SELECT epoch_us(max(greatest(starts_at, ends_at))) FROM raised_alerts)
    GROUP BY alertname, opened, due, notified
)
SELECT alertname, make_timestamptz(flush) AS sent_at, make_timestamptz(opened) AS opened_at, reason, firing, resolved
FROM flushes
WHERE reason IS NOT NULL
