SELECT batch_ts, condition_id, target_id,
       if(row_number() OVER history = 1, 'insert', 'flip') AS change_type,
       target_type, is_on, received_at, first_value(payload) OVER history AS payload
FROM $latest_observations
WINDOW history AS (PARTITION BY condition_id, target_id ORDER BY batch_ts)
QUALIFY is_on IS DISTINCT FROM lag(is_on) OVER history
