WITH known AS (
    SELECT condition_id, target_id, received_at, '-infinity'::TIMESTAMPTZ AS batch_ts FROM alerts
    UNION ALL
    SELECT condition_id, target_id, received_at, batch_ts FROM $usable_reports
)
SELECT f.batch_ts, condition_id, target_id, f.is_on, f.received_at,
       max(k.received_at) AS newest_known_at,
       (epoch_us(newest_known_at) - epoch_us(f.received_at)) / 1e6 AS seconds_behind
FROM $replay_alert_changes f
JOIN known k USING (condition_id, target_id)
WHERE f.change_type = 'flip' AND k.batch_ts < f.batch_ts AND k.received_at > f.received_at
GROUP BY f.batch_ts, condition_id, target_id, f.is_on, f.received_at
