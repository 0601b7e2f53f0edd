WITH f AS $flight_targets
SELECT s.id AS subscription_id, 'departures' AS scope_name, target_type, target_id
FROM subscriptions s JOIN f ON s.id = source_airport_id AND is_active
UNION
SELECT s.id, 'disrupted', target_type, target_id
FROM subscriptions s JOIN f ON s.id IN (source_airport_id, destination_airport_id)
WHERE status IN ('delayed', 'cancelled')
UNION
SELECT s.id, 'landing_soon', target_type, target_id
FROM subscriptions s JOIN f ON s.id = destination_airport_id AND is_active
WHERE arrival_time <= TIMESTAMPTZ '2026-02-03 13:00:00+00'
