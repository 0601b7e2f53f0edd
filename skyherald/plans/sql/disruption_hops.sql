WITH RECURSIVE legs AS (
    SELECT DISTINCT source_airport_id, destination_airport_id
    FROM $split_active_flights WHERE is_active
), reached(airport_id, hops, origin_airport_id) USING KEY (airport_id) AS (
    SELECT DISTINCT target_id, 0, target_id
    FROM alerts a JOIN conditions c ON c.id = a.condition_id
    WHERE is_on AND severity >= 3 AND target_type IN ('source_airport', 'destination_airport')
    UNION ALL
    SELECT destination_airport_id, min(hops) + 1, min(origin_airport_id)
    FROM reached JOIN legs ON source_airport_id = airport_id
    WHERE destination_airport_id NOT IN (SELECT airport_id FROM recurring.reached)
    GROUP BY destination_airport_id
)
SELECT * FROM reached
