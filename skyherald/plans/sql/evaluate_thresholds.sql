SELECT DISTINCT seq, condition_id, target_id, target_type, value,
       CASE WHEN fires_below THEN value < threshold ELSE value > threshold END AS is_on,
       payload, received_at
FROM readings
JOIN $rule_catalog USING (condition_id)
WHERE target_id IS NOT NULL AND isfinite(value)
