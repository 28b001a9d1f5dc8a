SELECT user_id, sum(score)::BIGINT AS score, count(*) AS events
FROM ($deliveries)
WHERE is_original
GROUP BY user_id
