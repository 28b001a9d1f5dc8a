SELECT
    user_id,
    window_start,
    window_start + 3600000 AS window_end,
    sum(score)::BIGINT AS score,
    sum(sum(score)) OVER (PARTITION BY user_id ORDER BY window_start)::BIGINT AS score_to_date
FROM ($events)
GROUP BY user_id, window_start
