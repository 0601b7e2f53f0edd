SELECT id, user_id, subscription_id, pushed_at,
       coalesce(max(batch_ts), any_value(alerts_triggered_at)) AS alerts_triggered_at,
       count(batch_ts) AS affected_batches
FROM user_subscriptions
LEFT JOIN $affected_followers ON user_subscription_id = id
GROUP BY id, user_id, subscription_id, pushed_at
