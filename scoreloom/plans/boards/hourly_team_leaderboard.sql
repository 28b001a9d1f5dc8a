SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY score DESC, team_id)::INT AS place,
    team_id,
    score
FROM (SELECT window_start, team_id, sum(score)::BIGINT AS score FROM ($events) GROUP BY ALL)
QUALIFY place <= 10
