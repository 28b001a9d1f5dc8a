SELECT event_id, arrival_ms, team_id, score, window_start, timing
FROM ($timed_events)
