SELECT batch_ts, count(*) AS staged_rows, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT target_id) FILTER (target_type = 'flight') AS flights_seen,
       (SELECT count(*) FROM $replay_alert_changes c WHERE c.batch_ts = s.batch_ts) AS changes,
       (SELECT count(*) FROM $affected_followers a WHERE a.batch_ts = s.batch_ts)
           AS subscriptions_served
FROM alerts_staging s
LEFT JOIN $rule_catalog USING (condition_id)
GROUP BY batch_ts
