WITH fetches AS (
    SELECT window_start + INTERVAL 100 MILLISECOND AS fetch_at, user_subscription_id
    FROM $stream_coalesce_notifications
), sent AS (
    SELECT user_subscription_id, alert_id, element, min(fetch_at) AS fetch_at
    FROM $pending_elements
    JOIN fetches USING (user_subscription_id)
    WHERE updated_at <= fetches.fetch_at
    GROUP BY user_subscription_id, alert_id, element
), pushes AS (
    SELECT fetch_at, user_subscription_id, list(alert_id ORDER BY alert_id) AS ids,
           to_json(list(element ORDER BY alert_id))::VARCHAR AS body
    FROM sent
    GROUP BY ALL
)
SELECT fetch_at, user_subscription_id, coalesce(ids, []) AS alert_ids,
       coalesce(body, '[]') AS alerts_json
FROM fetches
LEFT JOIN pushes USING (fetch_at, user_subscription_id)
