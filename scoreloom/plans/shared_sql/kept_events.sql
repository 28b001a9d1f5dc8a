-- For each row of "settings", the events that it does not drop.
SELECT *
FROM (
    SELECT * REPLACE (ts_ms - (ts_ms % window_ms + window_ms) % window_ms AS window_start)
    FROM (
        SELECT *, unnest((SELECT list(settings) FROM settings), recursive := true)
        FROM ($watched_events)
    )
)
WHERE high_ms < window_start + window_ms + lateness_ms
