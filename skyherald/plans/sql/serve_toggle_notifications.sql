SELECT seq, preference_id, user_subscription_id, is_on, list(alert_id ORDER BY alert_id) AS alert_ids,
       to_json(list(struct_insert(element, is_on := is_on) ORDER BY alert_id))::VARCHAR AS alerts_json
FROM $parse_toggle_notifications
JOIN $toggle_elements USING (preference_id)
GROUP BY ALL
