-- The events that raise the largest event time so far.
SELECT DISTINCT ON (high_ms) high_ms, arrival_ms, event_id, user_id
FROM ($watched_events)
ORDER BY high_ms, arrival_ms, event_id
