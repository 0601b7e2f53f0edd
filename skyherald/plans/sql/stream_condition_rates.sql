WITH placed AS (
    SELECT condition_id, is_on,
           to_timestamp((epoch_us(received_at) // 300000000 - unnest([0, 1])) * 300) AS window_start
    FROM (SELECT DISTINCT * FROM alerts_staging)
    WHERE condition_id IS NOT NULL AND received_at >= batch_ts - INTERVAL 10 MINUTE
)
SELECT window_start, condition_id, count(*) AS reports, count(*) FILTER (is_on) AS on_reports,
       on_reports / reports AS on_share
FROM placed
GROUP BY window_start, condition_id
