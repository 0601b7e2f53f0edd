WITH raised AS (
    SELECT target_type, target_id, condition_id, severity
    FROM alerts a JOIN conditions c ON c.id = a.condition_id
    WHERE is_on
)
SELECT id AS flight_id, flight_number,
       count(condition_id) FILTER (target_type = 'flight') AS flight_alerts,
       count(condition_id) FILTER (target_type = 'source_airport') AS source_alerts,
       count(condition_id) FILTER (target_type = 'destination_airport') AS destination_alerts,
       max(severity) AS max_severity,
       first(condition_id ORDER BY severity DESC NULLS LAST, condition_id) AS worst_condition_id
FROM $flight_targets
LEFT JOIN raised USING (target_type, target_id)
WHERE is_active
GROUP BY ALL
