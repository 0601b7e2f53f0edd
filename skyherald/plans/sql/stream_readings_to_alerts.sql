WITH reports AS (
    SELECT *, to_timestamp((epoch_us(received_at) // 300000000 + 1) * 300) AS batch_ts
    FROM $evaluate_thresholds
    WHERE payload IS NOT NULL
), winners AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY batch_ts, condition_id, target_id
                               ORDER BY received_at DESC, seq DESC) = 1
), changes AS (
    SELECT condition_id, target_id, coalesce(a.target_type, w.target_type) AS target_type, w.is_on,
           w.received_at, coalesce(a.payload, first_value(w.payload) OVER history) AS payload,
           batch_ts AS updated_at
    FROM winners w
    LEFT JOIN alerts a USING (condition_id, target_id)
    WINDOW history AS (PARTITION BY condition_id, target_id ORDER BY batch_ts)
    QUALIFY w.is_on IS DISTINCT FROM coalesce(lag(w.is_on) OVER history, a.is_on)
)
SELECT * FROM changes
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY condition_id, target_id)
UNION ALL
SELECT * EXCLUDE (id) FROM alerts ANTI JOIN changes USING (condition_id, target_id)
