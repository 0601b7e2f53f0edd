WITH keyed(rule, value) AS (
    SELECT 'flights.id', id::VARCHAR FROM flights
    UNION ALL SELECT 'condition_templates.id', id::VARCHAR FROM condition_templates
    UNION ALL SELECT 'conditions.id', id::VARCHAR FROM conditions
    UNION ALL SELECT 'subscriptions.id', id::VARCHAR FROM subscriptions
    UNION ALL SELECT 'user_subscriptions.id', id::VARCHAR FROM user_subscriptions
    UNION ALL SELECT 'user_subscription_conditions.id',
        id::VARCHAR FROM user_subscription_conditions
    UNION ALL SELECT 'alerts.id', id::VARCHAR FROM alerts
    UNION ALL SELECT 'condition_templates.name', name::VARCHAR FROM condition_templates
    UNION ALL SELECT 'alerts.condition_id+target_id',
        [condition_id, target_id]::VARCHAR FROM alerts
    UNION ALL SELECT 'user_subscriptions.user_id+subscription_id',
        [user_id, subscription_id]::VARCHAR FROM user_subscriptions
    UNION ALL SELECT 'user_subscription_conditions.user_subscription_id+condition_id',
        [user_subscription_id, condition_id]::VARCHAR FROM user_subscription_conditions
    UNION ALL SELECT 'import_lines.line_id', line_id::VARCHAR FROM import_lines
    UNION ALL SELECT 'notifications.seq', seq::VARCHAR FROM notifications
), numbered(rule, value, content) AS (
    SELECT 'alerts_staging.seq', seq, to_json(r)::VARCHAR FROM alerts_staging r
    UNION ALL SELECT 'readings.seq', seq, to_json(r)::VARCHAR FROM readings r
    UNION ALL SELECT 'preference_updates.seq', seq, to_json(r)::VARCHAR FROM preference_updates r
), required(source, cells) AS (
    SELECT 'flights', to_json(r) FROM flights r
    UNION ALL SELECT 'condition_templates', to_json(r) FROM condition_templates r
    UNION ALL SELECT 'conditions', to_json(r) FROM conditions r
    UNION ALL SELECT 'subscriptions', to_json(r) FROM subscriptions r
    UNION ALL SELECT 'alerts', to_json(r) FROM alerts r
    UNION ALL SELECT 'import_lines', to_json(r) FROM import_lines r
    UNION ALL SELECT 'notifications', to_json(r) FROM notifications r
    UNION ALL SELECT 'user_subscriptions', to_json(struct_pack(id, user_id, subscription_id))
        FROM user_subscriptions
    UNION ALL SELECT 'user_subscription_conditions',
        to_json(struct_pack(id, user_subscription_id, condition_id, is_on)) FROM user_subscription_conditions
    UNION ALL SELECT 'alerts_staging', to_json(struct_pack(seq, batch_ts, is_on, received_at))
        FROM alerts_staging
    UNION ALL SELECT 'readings', to_json(struct_pack(seq, received_at)) FROM readings
    UNION ALL SELECT 'preference_updates', to_json(struct_pack(seq, changed_at)) FROM preference_updates
)
SELECT rule, count(*) AS checked_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (kinds > 1) AS bad_rows,
       count(DISTINCT value) FILTER (kinds > 1) AS bad_values
FROM (
    SELECT rule, value, count(*) OVER (PARTITION BY rule, value) AS kinds FROM keyed
    UNION ALL
    SELECT rule, value::VARCHAR, count(DISTINCT content) OVER (PARTITION BY rule, value) FROM numbered
)
GROUP BY rule
UNION ALL
SELECT source || '.' || name || ' required', count(*),
       count(*) - count(cells ->> name), count(*) - count(cells ->> name), 0
FROM (SELECT *, unnest(json_keys(cells)) AS name FROM required)
GROUP BY source, name
