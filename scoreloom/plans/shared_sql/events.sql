-- The complete events, each with the start of its hour.
SELECT *, ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS window_start
FROM score_events
WHERE user_id IS NOT NULL AND team_id IS NOT NULL AND score IS NOT NULL AND ts_ms IS NOT NULL
