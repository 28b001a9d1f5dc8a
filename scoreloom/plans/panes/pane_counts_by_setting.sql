WITH settings AS (SELECT * FROM ($valid_settings) WHERE accumulating)
SELECT
    setting_id,
    count(*) FILTER (pane_kind = 'EARLY') AS early_panes,
    count(*) FILTER (pane_kind = 'ON_TIME') AS on_time_panes,
    count(*) FILTER (pane_kind = 'LATE') AS late_panes
FROM settings LEFT JOIN ($team_panes) USING (setting_id)
GROUP BY setting_id
