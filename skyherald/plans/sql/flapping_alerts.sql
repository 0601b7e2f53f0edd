WITH flips AS (SELECT * FROM $replay_alert_changes WHERE change_type = 'flip'), bursts AS (
    SELECT condition_id, target_id, a.target_type, a.batch_ts, count(*) AS flips
    FROM flips a
    JOIN flips b USING (condition_id, target_id)
    WHERE b.batch_ts >= a.batch_ts AND b.batch_ts < a.batch_ts + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT condition_id, target_id, target_type, count(*) AS total_flips, max(flips) AS peak_flips,
       first(batch_ts ORDER BY flips DESC, batch_ts) AS peak_start
FROM bursts
GROUP BY ALL
HAVING peak_flips >= 4
