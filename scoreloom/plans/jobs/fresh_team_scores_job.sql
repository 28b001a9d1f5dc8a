WITH watched AS (
    SELECT
        *,
        ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS window_start,
        max(ts_ms) OVER (ORDER BY arrival_ms, line_id) AS high_ms
    FROM ($checked_feed)
    WHERE reason IS NULL
)
SELECT
    team_id,
    window_start,
    window_start + 3600000 AS window_end,
    sum(score)::BIGINT AS score,
    first(user_id ORDER BY arrival_ms, line_id) AS first_user_id,
    first(ts_ms ORDER BY arrival_ms, line_id) AS first_ts_ms
FROM watched
WHERE high_ms < window_start + 10800000
GROUP BY team_id, window_start
