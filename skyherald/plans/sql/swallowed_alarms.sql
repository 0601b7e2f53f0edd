SELECT batch_ts, condition_id, target_id, count(DISTINCT r.seq) AS on_reports,
       min(r.received_at) AS first_on_at, max(r.received_at) AS last_on_at, w.seq AS winner_seq
FROM $winners_with_state w
JOIN $usable_reports r USING (batch_ts, condition_id, target_id)
WHERE r.is_on AND NOT w.is_on AND w.was_on IS NOT TRUE
GROUP BY ALL
