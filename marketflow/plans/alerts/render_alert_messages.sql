-- uses: summarized_alerts
SELECT alert_id, CASE WHEN ends_at IS NULL THEN 'firing' ELSE 'resolved' END AS status, summary,
    '[' || upper(status) || '] ' || alertname || chr(10) || summary AS message
FROM summarized_alerts
