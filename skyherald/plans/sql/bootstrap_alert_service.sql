WITH sizes AS (
    SELECT s.id AS subscription_id, s.name, count(f.id) AS flight_targets,
           count(DISTINCT f.source_airport_id) AS source_targets,
           count(DISTINCT f.destination_airport_id) AS destination_targets
    FROM $home_airports s
    LEFT JOIN $regenerate_flights f ON f.destination_airport_id = s.id AND f.status != 'cancelled'
    GROUP BY ALL
), rules AS $rule_catalog
SELECT *,
       flight_targets * (SELECT count(*) FROM rules WHERE target_type = 'flight')
       + source_targets * (SELECT count(*) FROM rules WHERE target_type = 'source_airport')
       + destination_targets * (SELECT count(*) FROM rules WHERE target_type = 'destination_airport')
       AS checks
FROM sizes
