SELECT sent_at - to_microseconds(epoch_us(sent_at) % 100000) AS window_start, user_subscription_id,
       count(*) AS mentions, count(DISTINCT seq) AS messages, min(sent_at) AS first_sent_at
FROM $parse_alert_notifications
WHERE status = 'ok'
GROUP BY ALL
