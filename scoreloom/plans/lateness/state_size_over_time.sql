WITH watched AS ($watched_events),
ticks AS (
    SELECT unnest(generate_series(
        min(arrival_ms) + (-min(arrival_ms) % 600000 + 600000) % 600000, max(arrival_ms), 600000
    )) AS tick_ms
    FROM watched
),
highs AS (SELECT arrival_ms, max(high_ms) AS high_ms FROM watched GROUP BY arrival_ms),
windows AS (
    SELECT window_start, min(arrival_ms) AS since_ms FROM watched GROUP BY team_id, window_start
),
users AS (SELECT min(arrival_ms) AS since_ms FROM watched GROUP BY user_id)
SELECT
    tick_ms,
    (SELECT count(*) FROM windows WHERE since_ms <= tick_ms AND high_ms < window_start + 10800000)
        AS windows_held,
    (SELECT count(*) FROM users WHERE since_ms <= tick_ms) AS users_held
FROM ticks ASOF JOIN highs ON tick_ms >= arrival_ms
