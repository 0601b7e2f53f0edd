WITH inbound AS (
    SELECT s.id AS subscription_id, source_airport_id
    FROM subscriptions s
    JOIN $regenerate_flights f ON f.destination_airport_id = s.id AND status != 'cancelled'
), old AS $rebuild_subscription_targets, new(subscription_id, target_type, target_id) AS (
    SELECT subscription_id, 'source_airport', source_airport_id FROM inbound
    UNION
    SELECT subscription_id, 'destination_airport', subscription_id FROM inbound
), gained AS (FROM new EXCEPT FROM old), lost AS (FROM old EXCEPT FROM new)
SELECT s.id AS subscription_id,
       (SELECT count(*) FROM old t WHERE t.subscription_id = s.id AND target_type = 'flight') AS flights_before,
       (SELECT count(*) FROM inbound t WHERE t.subscription_id = s.id) AS flights_after,
       (SELECT count(*) FROM gained t
        WHERE t.subscription_id = s.id AND target_type = 'source_airport') AS sources_gained,
       (SELECT count(*) FROM lost t
        WHERE t.subscription_id = s.id AND target_type = 'source_airport') AS sources_lost,
       (SELECT count(*) FROM gained t JOIN alerts USING (target_type, target_id)
        WHERE t.subscription_id = s.id AND is_on) AS alerts_gained,
       (SELECT count(*) FROM lost t JOIN alerts USING (target_type, target_id)
        WHERE t.subscription_id = s.id AND is_on) AS alerts_lost
FROM subscriptions s
