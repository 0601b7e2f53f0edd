SELECT a.condition_id AS condition_a, b.condition_id AS condition_b, count(*) AS shared_targets,
       count(*) FILTER (a.is_on) AS on_a, count(*) FILTER (b.is_on) AS on_b,
       count(*) FILTER (a.is_on AND b.is_on) AS on_both,
       on_both * shared_targets / (on_a * on_b) AS lift
FROM alerts a
JOIN alerts b USING (target_type, target_id)
WHERE a.condition_id < b.condition_id
GROUP BY a.condition_id, b.condition_id
HAVING on_both > 0
