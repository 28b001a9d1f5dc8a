WITH settings AS ($hourly_setting)
SELECT * EXCLUDE (setting_id, events), score - lag(score, 1, 0) OVER fired AS score_delta
FROM ($team_panes)
WINDOW fired AS (PARTITION BY team_id, window_start ORDER BY pane_time_ms)
QUALIFY pane_kind = 'ON_TIME' OR events > lag(events, 1, 0) OVER fired
