WITH chosen AS (
    SELECT id AS subscription_id,
           CASE WHEN id IN (SELECT destination_airport_id FROM flights WHERE status = 'cancelled')
                THEN 'disrupted'
                WHEN (SELECT count(*) FROM flights f WHERE f.source_airport_id = s.id)
                   > (SELECT count(*) FROM flights f WHERE f.destination_airport_id = s.id)
                THEN 'departures'
                ELSE 'standard' END AS scope_name
    FROM subscriptions s
), possible AS (
    FROM $custom_scope_targets
    UNION ALL
    SELECT subscription_id, 'standard', target_type, target_id FROM $rebuild_subscription_targets
)
FROM chosen JOIN possible USING (subscription_id, scope_name)
