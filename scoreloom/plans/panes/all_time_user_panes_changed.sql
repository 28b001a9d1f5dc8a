WITH timed AS (
    SELECT
        *,
        min(arrival_ms) OVER (PARTITION BY user_id) AS opened_ms,
        max(arrival_ms) OVER () AS end_ms
    FROM ($events)
),
deltas AS (
    SELECT
        user_id,
        opened_ms,
        end_ms,
        greatest(1, (arrival_ms - opened_ms + 599999) // 600000) AS period,
        sum(score)::BIGINT AS score_delta
    FROM timed
    GROUP BY ALL
)
SELECT
    user_id,
    period::INT AS pane_index,
    if(opened_ms + 600000 * period <= end_ms, 'PERIODIC', 'FINAL') AS pane_kind,
    least(opened_ms + 600000 * period, end_ms) AS pane_time_ms,
    sum(score_delta) OVER (PARTITION BY user_id ORDER BY period)::BIGINT AS score,
    score_delta
FROM deltas
