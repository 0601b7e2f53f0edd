SELECT a.country,
       row_number() OVER (PARTITION BY a.country ORDER BY count(*) DESC, a.id)::INTEGER AS place,
       a.id AS airport_id, a.name, count(*) AS route_count
FROM $load_airports_file a
JOIN $load_routes_file r ON a.id = r.destination_airport_id
WHERE a.country IS NOT NULL
GROUP BY a.country, a.id, a.name
QUALIFY place <= 30
