SELECT * FROM alerts
ANTI JOIN $rebuild_subscription_targets USING (target_type, target_id)
WHERE updated_at < TIMESTAMPTZ '2026-02-03 11:00:00+00'
