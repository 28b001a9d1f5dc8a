WITH windowed AS (
    SELECT *, ts_ms - (ts_ms % 20000 + 20000) % 20000 AS window_start
    FROM ($checked_log)
    WHERE reason IS NULL
),
judged AS (
    SELECT
        *, window_start = max(window_start) OVER (PARTITION BY file_name ORDER BY line_id) AS kept
    FROM windowed
)
SELECT
    team_id,
    window_start,
    coalesce(sum(score) FILTER (kept), 0)::BIGINT AS score,
    count(*) FILTER (NOT kept) AS stragglers,
    coalesce(sum(score) FILTER (NOT kept), 0)::BIGINT AS straggler_score,
    format(
        'User: {} Team: {} Score: {} Timestamp: {}',
        first(user_id ORDER BY ts_ms, user_id) FILTER (kept),
        team_id,
        (sum(score) FILTER (kept))::BIGINT,
        min(ts_ms) FILTER (kept)
    ) AS printed
FROM judged
GROUP BY team_id, window_start
