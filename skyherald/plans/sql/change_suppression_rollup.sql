WITH placed AS (
    SELECT unnest(['template', 'target_type', 'total']) AS level,
           unnest([r.name, r.target_type, 'all']) AS group_name,
           (batch_ts, condition_id, target_id) AS slot, c.change_type
    FROM $usable_reports r
    LEFT JOIN $replay_alert_changes c USING (batch_ts, condition_id, target_id)
)
SELECT level, group_name, count(*) AS reports, count(DISTINCT slot) AS winners,
       count(DISTINCT slot) FILTER (change_type IS NOT NULL) AS changes,
       1 - changes / reports AS suppressed_share
FROM placed
GROUP BY level, group_name
