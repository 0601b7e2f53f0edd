WITH checked(rule, value, is_good) AS (
    SELECT 'conditions.template_id', template_id::VARCHAR,
           template_id IN (SELECT id FROM condition_templates) FROM conditions
    UNION ALL
    SELECT 'alerts.condition_id', condition_id::VARCHAR,
           condition_id IN (SELECT id FROM conditions) FROM alerts
    UNION ALL
    SELECT 'alerts_staging.condition_id', condition_id::VARCHAR,
           condition_id IN (SELECT id FROM conditions) FROM alerts_staging
    UNION ALL
    SELECT 'readings.condition_id', condition_id::VARCHAR,
           condition_id IN (SELECT id FROM conditions) FROM readings
    UNION ALL
    SELECT 'user_subscription_conditions.condition_id', condition_id::VARCHAR,
           condition_id IN (SELECT id FROM conditions) FROM user_subscription_conditions
    UNION ALL
    SELECT 'user_subscriptions.subscription_id', subscription_id::VARCHAR,
           subscription_id IN (SELECT id FROM subscriptions) FROM user_subscriptions
    UNION ALL
    SELECT 'user_subscription_conditions.user_subscription_id', user_subscription_id::VARCHAR,
           user_subscription_id IN (SELECT id FROM user_subscriptions)
    FROM user_subscription_conditions
    UNION ALL
    SELECT 'preference_updates.preference_id', preference_id::VARCHAR,
           preference_id IN (SELECT id FROM user_subscription_conditions) FROM preference_updates
    UNION ALL
    SELECT 'alerts.target_id', target_id::VARCHAR,
           target_id IN (SELECT id FROM flights) FROM alerts WHERE target_type = 'flight'
    UNION ALL
    SELECT 'flights.status', status,
           status IN ('scheduled', 'departed', 'arrived', 'cancelled', 'delayed') FROM flights
    UNION ALL
    SELECT 'alerts.target_type', target_type,
           target_type IN ('flight', 'source_airport', 'destination_airport') FROM alerts
    UNION ALL
    SELECT 'condition_templates.target_type', target_type,
           target_type IN ('flight', 'source_airport', 'destination_airport')
    FROM condition_templates
)
SELECT rule, count(*) AS checked_rows, count(*) - count(value) AS null_rows,
       count(value) FILTER (NOT is_good) AS bad_rows,
       count(DISTINCT value) FILTER (NOT is_good) AS bad_values
FROM checked
GROUP BY rule
