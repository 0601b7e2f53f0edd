SELECT s.*, c.target_type, c.name
FROM alerts_staging s
JOIN $rule_catalog c USING (condition_id)
WHERE target_id IS NOT NULL AND payload IS NOT NULL
