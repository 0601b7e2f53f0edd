WITH spans AS (
    SELECT target_type, target_id, severity, started_at,
           coalesce(ended_at, TIMESTAMPTZ '2026-02-03 14:00:00+00') AS ended_at
    FROM $alert_episodes e JOIN conditions c ON c.id = e.condition_id
)
SELECT id AS flight_id, count(*) FILTER (target_type = 'source_airport') AS at_departure,
       count(*) FILTER (target_type = 'destination_airport') AS at_arrival,
       count(*) FILTER (target_type = 'flight') AS in_flight, max(severity) AS max_severity
FROM $flight_targets
JOIN spans USING (target_type, target_id)
WHERE status != 'cancelled'
  AND started_at <= if(target_type = 'source_airport', departure_time, arrival_time)
  AND ended_at > if(target_type = 'destination_airport', arrival_time, departure_time)
GROUP BY id
