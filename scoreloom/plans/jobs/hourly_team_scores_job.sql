WITH setting AS (SELECT 3600000 AS window_ms)
SELECT * FROM ($printed_team_windows)
