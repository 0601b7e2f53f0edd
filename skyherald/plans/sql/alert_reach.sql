SELECT id AS alert_id, condition_id, target_type, target_id,
       count(user_subscription_id) AS fanout_rows, count(DISTINCT user_subscription_id) AS reached,
       count(*) FILTER (is_listening) AS listening
FROM alerts
LEFT JOIN $reach USING (target_type, target_id, condition_id)
WHERE is_on
GROUP BY ALL
