WITH raises AS (
    SELECT preference_id, batch_ts
    FROM $replay_alert_changes
    JOIN $reach USING (target_type, target_id, condition_id)
    WHERE is_on
)
SELECT m.seq, m.preference_id, m.user_subscription_id, m.condition_id, m.changed_at,
       count(r.batch_ts) AS recent_raises, max(r.batch_ts) AS last_raise_at
FROM $preference_changes m
LEFT JOIN raises r ON r.preference_id = m.preference_id
                  AND r.batch_ts BETWEEN m.changed_at - INTERVAL 10 MINUTE AND m.changed_at
WHERE NOT m.is_on
GROUP BY ALL
