-- A pane is a user's latest at a full hour if it fired in the ten minutes up to that hour.
SELECT
    tick_ms,
    row_number() OVER (PARTITION BY tick_ms ORDER BY score DESC, user_id)::INT AS place,
    user_id,
    score
FROM (
    SELECT *, pane_time_ms + (-pane_time_ms % 3600000 + 3600000) % 3600000 AS tick_ms
    FROM ($user_panes)
)
WHERE tick_ms - pane_time_ms < 600000 AND tick_ms <= (SELECT max(arrival_ms) FROM ($events))
QUALIFY place <= 10
