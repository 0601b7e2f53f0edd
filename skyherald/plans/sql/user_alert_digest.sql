WITH heard AS (
    SELECT a.*, c.severity
    FROM $reached_alerts a
    JOIN conditions c ON c.id = a.condition_id
    WHERE is_on AND is_listening
)
SELECT user_id, count(*) AS alert_count,
       (SELECT count(DISTINCT user_subscription_id) FROM heard h WHERE h.user_id = d.user_id)
           AS subscription_count,
       max(severity) AS max_severity,
       list(alert_id ORDER BY severity DESC, updated_at DESC, alert_id)[1:5] AS top_alert_ids
FROM (SELECT DISTINCT user_id, alert_id, severity, updated_at FROM heard) d
GROUP BY user_id
