SELECT
    team_id,
    user_id,
    score,
    sum(score) OVER (PARTITION BY team_id)::BIGINT AS team_score,
    score / nullif(team_score, 0) AS score_share,
    rank() OVER (PARTITION BY team_id ORDER BY score DESC) AS place
FROM (SELECT team_id, user_id, sum(score)::BIGINT AS score FROM ($events) GROUP BY ALL)
