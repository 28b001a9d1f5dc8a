SELECT
    user_id,
    sum(score)::BIGINT AS score,
    count(*) AS events,
    first(team_id ORDER BY ts_ms, team_id) AS first_team_id,
    min(ts_ms) AS first_ts_ms
FROM ($events)
GROUP BY user_id
