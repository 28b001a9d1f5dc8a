WITH setting AS (SELECT 20000 AS window_ms)
SELECT * FROM ($printed_team_windows)
