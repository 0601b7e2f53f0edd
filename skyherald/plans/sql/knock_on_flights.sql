WITH RECURSIVE feeds AS (
    SELECT a.id AS feeder, b.id AS fed
    FROM flights a
    JOIN flights b ON b.airline_id = a.airline_id AND b.source_airport_id = a.destination_airport_id
    WHERE a.status != 'cancelled' AND b.status != 'cancelled'
      AND b.departure_time > a.arrival_time
      AND b.departure_time <= a.arrival_time + INTERVAL 90 MINUTE
), reached(flight_id, legs, root_flight_id) USING KEY (flight_id) AS (
    SELECT id, 0, id FROM flights WHERE status = 'delayed'
    UNION ALL
    SELECT fed, min(legs) + 1, min(root_flight_id)
    FROM reached JOIN feeds ON feeder = flight_id
    WHERE fed NOT IN (SELECT flight_id FROM recurring.reached)
    GROUP BY fed
)
SELECT flight_id, airline_id, destination_airport_id, legs, root_flight_id
FROM reached JOIN flights ON id = flight_id
