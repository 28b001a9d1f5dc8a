WITH settings AS (SELECT 20000 AS window_ms, 0 AS lateness_ms)
SELECT
    team_id,
    window_start,
    window_start + window_ms AS window_end,
    sum(score)::BIGINT AS score,
    count(*) AS events,
    first(user_id ORDER BY arrival_ms, event_id) AS first_user_id,
    first(ts_ms ORDER BY arrival_ms, event_id) AS first_ts_ms
FROM ($kept_events)
GROUP BY ALL
