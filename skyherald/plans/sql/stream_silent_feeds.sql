SELECT condition_id, target_id, received_at AS last_seen_at,
       lead(received_at) OVER (PARTITION BY condition_id, target_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT condition_id, target_id, received_at FROM readings)
WHERE condition_id IS NOT NULL AND target_id IS NOT NULL
QUALIFY coalesce(resumed_at, TIMESTAMPTZ '2026-02-03 14:00:00+00') > received_at + INTERVAL 5 MINUTE
