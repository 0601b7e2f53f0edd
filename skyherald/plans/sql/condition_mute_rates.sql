WITH switches AS (
    SELECT p.condition_id, p.is_on AS was_on, coalesce(arg_max(e.is_on, e.seq), p.is_on) AS is_on,
           count(*) FILTER (NOT e.is_on) AS offs, count(*) FILTER (e.is_on) AS ons
    FROM user_subscription_conditions p
    LEFT JOIN $preference_changes e ON e.preference_id = p.id
    GROUP BY p.id, p.condition_id, p.is_on
)
SELECT c.id AS condition_id, c.severity, count(was_on) AS preferences,
       count(*) FILTER (NOT was_on) AS muted_before, coalesce(sum(offs), 0)::BIGINT AS mutes,
       coalesce(sum(ons), 0)::BIGINT AS unmutes, count(*) FILTER (NOT is_on) AS muted_after,
       muted_after / nullif(preferences, 0) AS muted_share
FROM conditions c
LEFT JOIN switches s ON s.condition_id = c.id
GROUP BY c.id, c.severity
