SELECT batch_ts, condition_id, target_id, if(was_on IS NULL, 'insert', 'flip') AS change_type,
       alert_type AS target_type, is_on, received_at, alert_payload AS payload
FROM $winners_with_state
WHERE was_on IS DISTINCT FROM is_on
