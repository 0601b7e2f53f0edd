SELECT c.id AS condition_id, t.name, t.target_type, c.threshold, c.severity,
       t.name IN ('fog', 'low_altitude', 'low_fuel') AS fires_below
FROM conditions c
JOIN condition_templates t ON t.id = c.template_id
