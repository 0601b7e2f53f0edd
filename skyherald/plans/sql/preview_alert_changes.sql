WITH winners AS (
    SELECT * FROM $usable_reports
    QUALIFY row_number() OVER (PARTITION BY condition_id, target_id
                               ORDER BY received_at DESC, seq DESC) = 1
)
SELECT condition_id, target_id, if(a.id IS NULL, 'insert', 'flip') AS change_type, a.id AS alert_id,
       coalesce(a.target_type, w.target_type) AS target_type, w.is_on, w.received_at,
       coalesce(a.payload, w.payload) AS payload, w.payload AS staged_payload
FROM winners w
LEFT JOIN alerts a USING (condition_id, target_id)
WHERE a.id IS NULL OR a.is_on != w.is_on
