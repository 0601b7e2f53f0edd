SELECT id AS alert_id, * EXCLUDE (id)
FROM alerts
JOIN $reach USING (target_type, target_id, condition_id)
