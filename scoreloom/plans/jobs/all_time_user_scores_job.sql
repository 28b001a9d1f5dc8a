WITH totals AS (
    SELECT
        user_id,
        sum(score)::BIGINT AS score,
        first(team_id ORDER BY arrival_ms, line_id) AS first_team_id,
        first(ts_ms ORDER BY arrival_ms, line_id) AS first_ts_ms
    FROM ($checked_feed)
    WHERE reason IS NULL
    GROUP BY user_id
)
SELECT
    *,
    format('User: {} Team: {} Score: {} Timestamp: {}', user_id, first_team_id, score, first_ts_ms)
        AS printed
FROM totals
