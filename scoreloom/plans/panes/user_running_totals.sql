SELECT
    event_id,
    arrival_ms,
    user_id,
    sum(score)::BIGINT AS score_delta,
    sum(sum(score)) OVER (PARTITION BY user_id ORDER BY arrival_ms, event_id)::BIGINT
        AS running_score
FROM ($events)
GROUP BY event_id, arrival_ms, user_id
