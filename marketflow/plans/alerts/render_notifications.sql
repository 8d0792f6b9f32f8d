-- uses: notifications, summarized_alerts
SELECT alertname, sent_at, opened_at, reason, firing, resolved,
    coalesce(array_to_string([label.name || '=' || label.value
        FOR label IN list_sort(labels) IF label.name <> '' AND label.value <> ''], ','), '') AS labels,
    starts_at, CASE WHEN ends_at <= sent_at THEN 'resolved' ELSE 'firing' END AS status,
    '[' || upper(status) || '] ' || alertname || chr(10) || summary AS message
FROM notifications JOIN summarized_alerts USING (alertname)
WHERE starts_at BETWEEN opened_at AND sent_at
    AND (ends_at IS NULL OR ends_at > greatest(starts_at, sent_at - INTERVAL 6 MINUTE))
