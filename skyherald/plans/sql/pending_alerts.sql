SELECT user_subscription_id, alert_id, condition_id, target_id, target_type, is_on, payload,
       updated_at
FROM $reached_alerts
WHERE is_listening AND updated_at > coalesce(pushed_at, TIMESTAMPTZ '2000-01-01 00:00:00+00')
