WITH pushes AS (
    SELECT user_subscription_id AS id, list(alert_id ORDER BY alert_id) AS ids,
           to_json(list(element ORDER BY alert_id))::VARCHAR AS body
    FROM $pending_elements
    GROUP BY ALL
)
SELECT id AS user_subscription_id, coalesce(ids, []) AS alert_ids, coalesce(body, '[]') AS alerts_json,
       if(ids IS NULL, pushed_at, TIMESTAMPTZ '2026-02-03 12:00:00+00') AS pushed_at
FROM user_subscriptions
LEFT JOIN pushes USING (id)
