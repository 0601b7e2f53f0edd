WITH airlines AS $load_airlines_file
SELECT count(*) AS total_routes,
       (SELECT count(*) FROM airlines) AS total_airlines,
       count(a.id) AS joinable_routes,
       count(*) - count(r.airline_id) AS null_airline_routes,
       count(r.airline_id) - count(a.id) AS unknown_airline_routes
FROM $load_routes_file r
LEFT JOIN airlines a ON a.id = r.airline_id
