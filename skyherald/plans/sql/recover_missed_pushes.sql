SELECT f.user_subscription_id, u.alerts_triggered_at, f.alert_ids, f.pushed_at
FROM $fetch_pending_pushes f
JOIN user_subscriptions u ON u.id = f.user_subscription_id
WHERE u.alerts_triggered_at > coalesce(u.pushed_at, TIMESTAMPTZ '2000-01-01 00:00:00+00')
