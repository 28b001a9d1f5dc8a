SELECT
    team_id,
    sum(score)::BIGINT AS score,
    count(*) AS events,
    count(DISTINCT user_id) AS players,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms
FROM ($events)
GROUP BY team_id
