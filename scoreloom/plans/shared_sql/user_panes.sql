-- Each user's total at every tenth minute after the user's first arrival.
WITH counted AS ($events),
ledger AS (
    SELECT
        user_id,
        arrival_ms,
        sum(sum(score)) OVER (PARTITION BY user_id ORDER BY arrival_ms)::BIGINT AS score
    FROM counted
    GROUP BY user_id, arrival_ms
),
timers AS (
    SELECT
        user_id,
        generate_series(min(arrival_ms) + 600000, (SELECT max(arrival_ms) FROM counted), 600000)
            AS times
    FROM counted
    GROUP BY user_id
),
panes AS (
    SELECT user_id, generate_subscripts(times, 1)::INT AS pane_index, unnest(times) AS pane_time_ms
    FROM timers
)
SELECT panes.*, score
FROM panes ASOF JOIN ledger ON panes.user_id = ledger.user_id AND pane_time_ms >= arrival_ms
