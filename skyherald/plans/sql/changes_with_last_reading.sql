SELECT c.batch_ts, c.condition_id, c.target_id, c.is_on, c.received_at,
       r.seq AS reading_seq, r.received_at AS reading_at, r.value AS reading_value
FROM $replay_alert_changes c
LEFT JOIN readings r ON r.condition_id = c.condition_id AND r.target_id = c.target_id
    AND isfinite(r.value)
    AND r.received_at BETWEEN c.received_at - INTERVAL 15 MINUTE AND c.received_at
QUALIFY row_number() OVER (PARTITION BY c.batch_ts, c.condition_id, c.target_id
                           ORDER BY r.received_at DESC, r.seq DESC) = 1
