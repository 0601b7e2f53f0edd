SELECT preference_id, alert_id,
       struct_pack(alert_id, condition_id, target_id, target_type, payload,
                   updated_at := strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'))
           AS element
FROM $reached_alerts
WHERE is_on
