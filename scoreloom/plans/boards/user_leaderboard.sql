SELECT
    user_id,
    score,
    rank() OVER (ORDER BY score DESC) AS place,
    min(score) OVER (ORDER BY score RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - score
        AS points_behind
FROM (SELECT user_id, sum(score)::BIGINT AS score FROM ($events) GROUP BY user_id)
