WITH changes AS (SELECT * FROM $winners_with_state WHERE was_on IS DISTINCT FROM is_on)
SELECT condition_id, target_id, alert_type AS target_type, is_on, received_at, payload,
       batch_ts AS updated_at
FROM changes
QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY condition_id, target_id)
UNION ALL
SELECT * EXCLUDE (id) FROM alerts ANTI JOIN changes USING (condition_id, target_id)
