SELECT user_subscription_id, alert_id, updated_at,
       struct_pack(alert_id, condition_id, target_id, target_type, is_on, payload,
                   updated_at := strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'))
           AS element
FROM $pending_alerts
