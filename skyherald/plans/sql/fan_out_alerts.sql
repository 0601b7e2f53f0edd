SELECT alert_id, condition_id, target_id, is_on, payload, updated_at, user_subscription_id,
       preference_id AS user_subscription_condition_id, target_type, pushed_at,
       is_listening AS usc_is_on
FROM $reached_alerts
