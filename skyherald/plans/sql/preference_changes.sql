WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY preference_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM preference_updates WHERE request IN ('on', 'off', 'flip'))
), switched AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS seq, id AS preference_id, user_subscription_id,
           condition_id, is_on, NULL::TIMESTAMPTZ AS changed_at, is_on AS was_on
    FROM user_subscription_conditions
    UNION ALL
    SELECT t.turn, t.seq, s.preference_id, s.user_subscription_id, s.condition_id,
           if(t.request = 'flip', NOT s.is_on, t.request = 'on'), t.changed_at, s.is_on
    FROM switched s
    JOIN turns t ON t.preference_id = s.preference_id AND t.turn = s.turn + 1
)
SELECT * EXCLUDE (turn, was_on) FROM switched WHERE is_on != was_on
