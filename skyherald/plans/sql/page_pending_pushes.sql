WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_subscription_id ORDER BY alert_id) + 49) // 50 AS page
    FROM $pending_elements
)
SELECT user_subscription_id, page, list(alert_id ORDER BY alert_id) AS alert_ids,
       to_json(list(element ORDER BY alert_id))::VARCHAR AS alerts_json
FROM paged
GROUP BY ALL
