SELECT batch_ts, condition_id, target_id, target_type, seq, is_on, payload, received_at,
       count(DISTINCT seq) OVER same_key AS reports
FROM $usable_reports
WINDOW same_key AS (PARTITION BY batch_ts, condition_id, target_id)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, seq DESC) = 1
