SELECT *,
       unnest(['flight', 'source_airport', 'destination_airport']) AS target_type,
       unnest([id, source_airport_id, destination_airport_id]) AS target_id
FROM $split_active_flights
