SELECT DISTINCT subscription_id, target_type, target_id FROM $watched_flight_targets
