WITH totals AS (
    SELECT
        user_id,
        sum(score)::BIGINT AS score,
        first(team_id ORDER BY ts_ms, team_id) AS team_id,
        min(ts_ms) AS ts_ms
    FROM ($checked_log)
    WHERE reason IS NULL
    GROUP BY user_id
)
SELECT
    *, format('User: {} Team: {} Score: {} Timestamp: {}', user_id, team_id, score, ts_ms) AS printed
FROM totals
