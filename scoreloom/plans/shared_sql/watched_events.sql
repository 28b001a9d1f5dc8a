-- The events, each with the largest event time up to its own arrival. Its own time lies inside
-- its window, so including it never makes an event late.
SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, event_id) AS high_ms
FROM ($events)
