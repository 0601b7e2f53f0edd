SELECT p.id, p.user_subscription_id, p.condition_id,
       coalesce(arg_max(e.is_on, e.seq), p.is_on) AS is_on,
       coalesce(arg_max(e.changed_at, e.seq), p.last_changed_at) AS last_changed_at,
       count(e.seq) AS changes
FROM user_subscription_conditions p
LEFT JOIN $preference_changes e ON e.preference_id = p.id
GROUP BY p.id, p.user_subscription_id, p.condition_id, p.is_on, p.last_changed_at
