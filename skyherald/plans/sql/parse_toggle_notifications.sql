WITH messages AS (
    SELECT seq, sent_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM notifications
    WHERE channel = 'subscription_condition_changes'
), judged AS (
    SELECT *,
           coalesce(json_type(doc) = 'OBJECT', false)
           AND coalesce(json_type(doc, '/id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
           AND coalesce(json_type(doc, '/user_subscription_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
           AND coalesce(json_type(doc, '/is_on'), 'NULL') IN ('NULL', 'BOOLEAN') AS is_valid
    FROM messages
)
SELECT seq, sent_at, coalesce(try_cast(doc ->> 'id' AS BIGINT), 0) AS preference_id,
       coalesce(try_cast(doc ->> 'user_subscription_id' AS BIGINT), 0) AS user_subscription_id,
       coalesce(try_cast(doc ->> 'is_on' AS BOOLEAN), false) AS is_on, 'ok' AS status
FROM judged WHERE is_valid
UNION ALL
SELECT seq, sent_at, NULL, NULL, NULL, 'rejected' FROM judged WHERE NOT is_valid
