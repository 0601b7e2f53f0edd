WITH RECURSIVE raised AS (
    SELECT id AS alert_id, condition_id, target_id AS airport_id
    FROM alerts WHERE is_on AND target_type IN ('source_airport', 'destination_airport')
), links AS (
    SELECT DISTINCT unnest([a.alert_id, b.alert_id]) AS near, unnest([b.alert_id, a.alert_id]) AS far
    FROM $split_active_flights f
    JOIN raised a ON a.airport_id = f.source_airport_id
    JOIN raised b ON b.airport_id = f.destination_airport_id AND b.condition_id = a.condition_id
    WHERE f.is_active
), labelled(alert_id, incident_id) USING KEY (alert_id) AS (
    SELECT alert_id, alert_id FROM raised
    UNION ALL
    SELECT far, min(offer.incident_id)
    FROM labelled offer
    JOIN links ON near = offer.alert_id
    JOIN recurring.labelled own ON own.alert_id = far
    WHERE offer.incident_id < own.incident_id
    GROUP BY far
)
SELECT *, count(*) OVER (PARTITION BY incident_id) AS incident_size
FROM raised JOIN labelled USING (alert_id)
