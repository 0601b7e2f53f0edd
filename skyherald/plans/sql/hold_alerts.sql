WITH RECURSIVE turns AS MATERIALIZED (
    SELECT seq, condition_id, target_id, received_at, is_on AS raw_on,
           row_number() OVER (PARTITION BY condition_id, target_id ORDER BY received_at, seq) AS turn
    FROM $evaluate_thresholds
), held AS (
    SELECT *, CASE WHEN raw_on THEN received_at END AS held_since FROM turns WHERE turn = 1
    UNION ALL
    SELECT t.*,
           CASE WHEN t.received_at < h.held_since + INTERVAL 3 MINUTE THEN h.held_since
                WHEN t.raw_on THEN t.received_at END
    FROM held h
    JOIN turns t ON t.condition_id = h.condition_id AND t.target_id = h.target_id
                AND t.turn = h.turn + 1
)
SELECT * EXCLUDE (turn, held_since), held_since IS NOT NULL AS is_on, held_since FROM held
