SELECT subscription_id, target_type, target_id, max(arrival_time) AS expired_at,
       (SELECT count(*) FROM alerts a
        WHERE a.is_on AND a.target_type = t.target_type AND a.target_id = t.target_id) AS alerts_on
FROM $watched_flight_targets t
GROUP BY subscription_id, target_type, target_id
HAVING NOT bool_or(arrival_time > TIMESTAMPTZ '2026-02-03 14:00:00+00')
