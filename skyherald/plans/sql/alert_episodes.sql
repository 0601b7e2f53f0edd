WITH changes AS $replay_alert_changes, openings AS (
    SELECT condition_id, target_id, target_type, updated_at AS started_at,
           '-infinity'::TIMESTAMPTZ AS turn
    FROM alerts WHERE is_on
    UNION ALL
    SELECT condition_id, target_id, target_type, batch_ts, batch_ts FROM changes WHERE is_on
), closed AS (
    SELECT *, (SELECT min(c.batch_ts) FROM changes c
               WHERE c.condition_id = o.condition_id AND c.target_id = o.target_id
                 AND c.batch_ts > o.turn) AS ended_at
    FROM openings o
)
SELECT condition_id, target_id,
       row_number() OVER (PARTITION BY condition_id, target_id ORDER BY turn)::INTEGER AS episode_no,
       target_type, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM closed
