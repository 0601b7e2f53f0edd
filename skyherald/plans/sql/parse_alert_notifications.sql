WITH messages AS (
    SELECT seq, sent_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM notifications
    WHERE channel = 'user_subscription_alerts'
), listed AS (
    SELECT *, coalesce(json_type(doc, '/user_subscription_ids'), 'NULL') AS list_type,
           coalesce(json_extract(doc, '$$.user_subscription_ids[*]'), []) AS ids
    FROM messages
), judged AS (
    SELECT *,
           coalesce(json_type(doc) = 'OBJECT' AND list_type IN ('NULL', 'ARRAY'), false)
           AND len([x FOR x IN ids IF json_type(x) IN ('BIGINT', 'UBIGINT')
                                      AND try_cast(x AS BIGINT) IS NOT NULL]) = len(ids) AS is_valid
    FROM listed
)
SELECT seq, generate_subscripts(ids, 1)::INTEGER AS place, sent_at,
       try_cast(unnest(ids) AS BIGINT) AS user_subscription_id, 'ok' AS status
FROM judged WHERE is_valid
UNION ALL
SELECT seq, 0, sent_at, NULL, 'rejected' FROM judged WHERE NOT is_valid
