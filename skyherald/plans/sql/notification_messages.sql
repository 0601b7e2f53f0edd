SELECT batch_ts, (id - (id % 1000 + 1000) % 1000) // 1000 AS bucket, count(*) AS id_count,
       '{"user_subscription_ids":[' || string_agg(id, ',' ORDER BY id) || ']}' AS body
FROM $affected_followers affected(batch_ts, id)
GROUP BY ALL
