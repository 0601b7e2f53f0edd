SELECT subscription_id, flight_id, condition_id, target_type, target_id, name, threshold
FROM $watched_flight_targets
JOIN $rule_catalog USING (target_type)
