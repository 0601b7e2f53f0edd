SELECT w.*,
       coalesce(lag(w.is_on) OVER history, a.is_on) AS was_on,
       coalesce(a.target_type, w.target_type) AS alert_type,
       coalesce(a.payload, first_value(w.payload) OVER history) AS alert_payload
FROM $latest_observations w
LEFT JOIN alerts a USING (condition_id, target_id)
WINDOW history AS (PARTITION BY w.condition_id, w.target_id ORDER BY w.batch_ts)
