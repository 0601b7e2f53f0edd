WITH expected AS (
    SELECT condition_id, target_id, target_type, count(*) AS watching_subscriptions
    FROM $rebuild_subscription_targets
    JOIN $rule_catalog USING (target_type)
    GROUP BY ALL
), heard AS (
    SELECT condition_id, target_id, max(received_at) AS last_report_at
    FROM alerts_staging WHERE payload IS NOT NULL
    GROUP BY ALL
)
SELECT condition_id, target_id, e.target_type, if(last_report_at IS NULL, 'never', 'stale') AS gap,
       last_report_at, watching_subscriptions, a.is_on AS stored_is_on
FROM expected e
LEFT JOIN heard USING (condition_id, target_id)
LEFT JOIN alerts a USING (condition_id, target_id)
WHERE last_report_at IS NULL OR last_report_at < TIMESTAMPTZ '2026-02-03 13:30:00+00'
