SELECT r.id, r.id AS route_id, r.airline_id,
       coalesce(a.iata, a.icao, 'XX') || left(printf('%04d', r.id), 4) AS flight_number,
       r.source_airport_id, r.destination_airport_id,
       TIMESTAMPTZ '2026-02-03 12:00:00+00' + to_hours(r.id % 12) AS departure_time,
       TIMESTAMPTZ '2026-02-03 14:00:00+00' + to_hours(r.id % 12) AS arrival_time,
       CASE 0 WHEN r.id % 15 THEN 'cancelled' WHEN r.id % 7 THEN 'delayed'
              WHEN r.id % 5 THEN 'departed' ELSE 'scheduled' END AS status
FROM $load_routes_file r
JOIN $load_airlines_file a ON a.id = r.airline_id
