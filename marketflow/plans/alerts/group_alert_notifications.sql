-- uses: notifications
SELECT alertname, sent_at, opened_at, reason, firing, resolved FROM notifications
