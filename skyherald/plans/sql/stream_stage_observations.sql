SELECT batch_ts, count(*) FILTER (is_whole) AS staged_rows,
       count(*) FILTER (NOT is_whole) AS quarantined_rows,
       coalesce(sum(strlen(payload)) FILTER (is_whole), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, condition_id IS NOT NULL AND target_id IS NOT NULL AND payload IS NOT NULL AS is_whole
    FROM alerts_staging
)
GROUP BY batch_ts
