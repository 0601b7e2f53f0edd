WITH changes AS $preview_alert_changes
SELECT condition_id, target_id, target_type, is_on, received_at, payload,
       TIMESTAMPTZ '2026-02-03 14:00:00+00' AS updated_at
FROM changes
UNION ALL
SELECT * EXCLUDE (id) FROM alerts ANTI JOIN changes USING (condition_id, target_id)
