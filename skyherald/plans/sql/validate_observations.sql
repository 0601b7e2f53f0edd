SELECT seq, batch_ts, condition_id, target_id,
       CASE WHEN condition_id IS NULL THEN 'null_condition'
            WHEN name IS NULL THEN 'unknown_condition'
            WHEN target_id IS NULL THEN 'null_target'
            WHEN payload IS NULL THEN 'null_payload' END AS reason,
       count(*) AS copies
FROM alerts_staging
LEFT JOIN $rule_catalog USING (condition_id)
WHERE reason IS NOT NULL
GROUP BY ALL
