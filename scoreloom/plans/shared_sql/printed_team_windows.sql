-- Printed team totals over the valid log lines, for the window length in "setting".
WITH totals AS (
    SELECT
        team_id,
        ts_ms - (ts_ms % window_ms + window_ms) % window_ms AS window_start,
        window_start + window_ms AS window_end,
        sum(score)::BIGINT AS score,
        first(user_id ORDER BY ts_ms, user_id) AS first_user_id,
        min(ts_ms) AS first_ts_ms
    FROM (SELECT *, (SELECT window_ms FROM setting) AS window_ms FROM ($checked_log))
    WHERE reason IS NULL
    GROUP BY team_id, window_start, window_ms
)
SELECT
    *,
    format('User: {} Team: {} Score: {} Timestamp: {}', first_user_id, team_id, score, first_ts_ms)
        AS printed
FROM totals
