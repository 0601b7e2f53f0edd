WITH changes AS (
    SELECT * FROM $replay_alert_changes WHERE batch_ts <= TIMESTAMPTZ '2026-02-03 13:00:00+00'
)
SELECT condition_id, target_id, target_type, is_on, received_at, payload, batch_ts AS updated_at
FROM changes
QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY condition_id, target_id)
UNION ALL
SELECT * EXCLUDE (id) FROM alerts ANTI JOIN changes USING (condition_id, target_id)
