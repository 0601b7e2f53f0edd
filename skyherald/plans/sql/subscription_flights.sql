SELECT s.id AS subscription_id, f.id AS flight_id, source_airport_id, destination_airport_id
FROM subscriptions s
JOIN $split_active_flights f ON f.destination_airport_id = s.id AND f.is_active
