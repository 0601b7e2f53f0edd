SELECT id, name, view_name, false AS is_new FROM subscriptions
UNION ALL
SELECT id, name, 'subscription_' || id, true
FROM $home_airports
WHERE id NOT IN (SELECT id FROM subscriptions)
