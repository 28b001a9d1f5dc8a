SELECT
    team_id,
    window_start,
    window_start + 3600000 AS window_end,
    sum(score)::BIGINT AS score,
    count(*) AS events
FROM ($timed_events)
WHERE timing = 'ON_TIME' AND window_start + 3600000 <= (SELECT max(ts_ms) FROM ($events))
GROUP BY team_id, window_start
