WITH trials AS (
    SELECT r.*, fires_below, threshold, unnest([80, 90, 100, 110, 120]) AS threshold_percent
    FROM $evaluate_thresholds r
    JOIN $rule_catalog USING (condition_id)
), flags AS (
    SELECT *, trunc(threshold::BIGINT * threshold_percent / 100)::BIGINT AS trial_threshold,
           if(fires_below, value < trial_threshold, value > trial_threshold) AS flagged
    FROM trials
), turns AS (
    SELECT *, lag(flagged, 1, false) OVER (PARTITION BY condition_id, target_id, threshold_percent
                                           ORDER BY received_at, seq) AS was_flagged
    FROM flags
)
SELECT condition_id, threshold_percent, trial_threshold, count(*) FILTER (flagged) AS on_readings,
       count(*) FILTER (flagged AND NOT was_flagged) AS raises,
       count(DISTINCT target_id) FILTER (flagged) AS targets_alerted
FROM turns
GROUP BY ALL
