WITH behind AS (
    SELECT user_subscription_id, count(*) AS n, sum(strlen(payload)) AS bytes,
           min(updated_at) AS oldest
    FROM $pending_alerts
    GROUP BY ALL
)
SELECT s.id AS subscription_id, count(u.id) AS followers,
       count(u.id) FILTER (u.pushed_at IS NULL) AS never_pushed, count(n) AS followers_behind,
       coalesce(sum(n), 0)::BIGINT AS pending_rows, coalesce(max(n), 0) AS largest_backlog,
       coalesce(sum(bytes), 0)::BIGINT AS payload_bytes, min(oldest) AS oldest_updated_at
FROM subscriptions s
LEFT JOIN user_subscriptions u ON u.subscription_id = s.id
LEFT JOIN behind b ON b.user_subscription_id = u.id
GROUP BY s.id
