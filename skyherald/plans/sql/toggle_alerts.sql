SELECT e.seq, e.preference_id, e.user_subscription_id, a.alert_id, a.condition_id, a.target_id,
       a.target_type, a.payload, a.updated_at, e.is_on
FROM $preference_changes e
JOIN $reached_alerts a ON a.preference_id = e.preference_id AND a.is_on
