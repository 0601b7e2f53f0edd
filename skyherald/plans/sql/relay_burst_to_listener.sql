WITH listening AS (SELECT * FROM $reach WHERE is_listening), named AS (
    SELECT user_subscription_id
    FROM $preview_alert_changes
    JOIN listening USING (target_type, target_id, condition_id)
)
SELECT TIMESTAMPTZ '2026-02-03 14:00:00.1+00' AS fetch_at, user_subscription_id,
       count(*) AS alert_count, count(*) FILTER (is_on) AS on_count
FROM $merge_staged_alerts
JOIN listening USING (target_type, target_id, condition_id)
SEMI JOIN named USING (user_subscription_id)
WHERE updated_at > coalesce(pushed_at, TIMESTAMPTZ '2000-01-01 00:00:00+00') AND updated_at <= fetch_at
GROUP BY user_subscription_id
