SELECT
    team_id,
    window_start,
    window_start + 3600000 AS window_end,
    sum(score)::BIGINT AS score,
    count(*) AS events
FROM (
    SELECT
        team_id,
        score,
        ts_ms - (ts_ms % 600000 + 600000) % 600000 - 600000 * unnest(range(6)) AS window_start
    FROM ($events)
)
GROUP BY team_id, window_start
