WITH r AS $evaluate_thresholds, centres AS (
    SELECT condition_id, list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
    FROM r GROUP BY condition_id
), spreads AS (
    SELECT condition_id, median_value,
           list_sort(list(abs(value - median_value)))[(count(*) + 1) // 2] AS median_deviation
    FROM r JOIN centres USING (condition_id)
    GROUP BY condition_id, median_value
)
SELECT seq, condition_id, target_id, received_at, value, median_value, median_deviation, is_on
FROM r
JOIN spreads USING (condition_id)
WHERE abs(value - median_value) > 8 * median_deviation
