WITH judged AS (
    SELECT *,
           coalesce(pushed_at < TIMESTAMPTZ '2026-02-02 12:00:00+00', false)
           OR id NOT IN (SELECT user_subscription_id FROM user_subscription_conditions WHERE is_on) AS is_dormant
    FROM user_subscriptions
), pending AS $pending_alerts
SELECT id AS user_subscription_id, user_id, subscription_id,
       (SELECT count(*) FROM user_subscription_conditions p WHERE p.user_subscription_id = u.id)
           AS preferences_removed,
       (SELECT count(*) FROM pending p WHERE p.user_subscription_id = u.id) AS undelivered,
       (SELECT count(*) FROM judged o WHERE o.user_id = u.user_id AND NOT o.is_dormant) AS subscriptions_left
FROM judged u
WHERE is_dormant
