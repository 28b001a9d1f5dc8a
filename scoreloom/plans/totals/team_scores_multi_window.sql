SELECT
    window_ms,
    team_id,
    ts_ms - (ts_ms % window_ms + window_ms) % window_ms AS window_start,
    sum(score)::BIGINT AS score,
    count(*) AS events
FROM (
    SELECT team_id, score, ts_ms, unnest([20000, 3600000, 86400000])::BIGINT AS window_ms
    FROM ($events)
)
GROUP BY ALL
