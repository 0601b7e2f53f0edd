WITH states AS (
    SELECT condition_id, target_id, is_on, updated_at AS since, 0 AS phase FROM alerts
    UNION ALL
    SELECT condition_id, target_id, is_on, batch_ts, 1 FROM $replay_alert_changes
), stretches AS (
    SELECT *,
           coalesce(lead(since) OVER (PARTITION BY condition_id, target_id ORDER BY phase, since),
                    (SELECT max(batch_ts) FROM $latest_observations)) AS holds_until
    FROM states
)
SELECT condition_id, target_id, since AS raised_at, since + INTERVAL 30 MINUTE AS due_at
FROM stretches
JOIN $rule_catalog USING (condition_id)
WHERE is_on AND severity >= 3 AND holds_until > due_at
