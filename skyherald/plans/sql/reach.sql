SELECT t.target_type, t.target_id, p.condition_id, u.subscription_id, u.user_id, u.pushed_at,
       u.id AS user_subscription_id, p.id AS preference_id, p.is_on AS is_listening
FROM $rebuild_subscription_targets t
JOIN user_subscriptions u USING (subscription_id)
JOIN user_subscription_conditions p ON p.user_subscription_id = u.id
