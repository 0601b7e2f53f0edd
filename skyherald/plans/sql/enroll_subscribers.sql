SELECT user_subscription_id, condition_id, is_on, last_changed_at, false AS is_new
FROM user_subscription_conditions
UNION ALL
SELECT *, true, TIMESTAMPTZ '2026-02-03 12:00:00+00', true
FROM (
    SELECT id, unnest((SELECT list(id) FROM conditions)) FROM user_subscriptions
    EXCEPT
    SELECT user_subscription_id, condition_id FROM user_subscription_conditions
)
