SELECT s.id AS subscription_id, f.id AS flight_id, f.arrival_time, f.target_type, f.target_id
FROM subscriptions s
JOIN $flight_targets f ON f.destination_airport_id = s.id AND f.is_active
