SELECT user_id, sum(score)::BIGINT AS score, sum(is_new)::BIGINT AS new_events
FROM (
    SELECT user_id, score, 0 AS is_new FROM opening_totals
    UNION ALL
    SELECT user_id, score, 1 FROM ($events)
)
GROUP BY user_id
