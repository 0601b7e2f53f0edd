WITH changes AS $replay_alert_changes, grid AS (
    SELECT batch_ts, unnest((SELECT list(id) FROM conditions)) AS condition_id
    FROM (SELECT DISTINCT batch_ts FROM alerts_staging)
), states AS (
    SELECT condition_id, target_id, is_on, '-infinity'::TIMESTAMPTZ AS since, 'stored' AS cause
    FROM alerts
    UNION ALL
    SELECT condition_id, target_id, is_on, batch_ts, change_type FROM changes
), standing AS (
    SELECT g.*, s.is_on, s.since = g.batch_ts AS is_fresh, s.cause
    FROM grid g
    LEFT JOIN states s ON s.condition_id = g.condition_id AND s.since <= g.batch_ts
    QUALIFY row_number() OVER (PARTITION BY g.batch_ts, g.condition_id, s.target_id
                               ORDER BY s.since DESC) = 1
)
SELECT batch_ts, condition_id, count(*) FILTER (is_fresh AND is_on) AS raised,
       count(*) FILTER (is_fresh AND NOT is_on AND cause = 'flip') AS cleared,
       count(*) FILTER (is_on) AS open_alerts
FROM standing
GROUP BY ALL
