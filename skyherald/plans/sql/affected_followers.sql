SELECT DISTINCT batch_ts, user_subscription_id
FROM $replay_alert_changes
JOIN $reach USING (target_type, target_id, condition_id)
WHERE is_listening
