WITH watched AS (
    SELECT
        *,
        ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS window_start,
        max(ts_ms) OVER (ORDER BY arrival_ms, line_id) AS high_ms
    FROM ($checked_feed)
    WHERE reason IS NULL
),
totals AS (
    SELECT
        team_id,
        window_start,
        sum(score)::BIGINT AS score,
        coalesce(
            sum(score) FILTER (high_ms < window_start + 3600000),
            first(score ORDER BY arrival_ms, line_id)
        )::BIGINT AS on_time_score,
        first(user_id ORDER BY arrival_ms, line_id) AS user_id,
        first(ts_ms ORDER BY arrival_ms, line_id) AS ts_ms
    FROM watched
    WHERE high_ms < window_start + 10800000
    GROUP BY team_id, window_start
)
SELECT
    * EXCLUDE (user_id, ts_ms),
    format('User: {} Team: {} Score: {} Timestamp: {}', user_id, team_id, on_time_score, ts_ms)
        AS printed
FROM totals
