WITH settings AS (SELECT * REPLACE (false AS accumulating) FROM ($hourly_setting))
SELECT * EXCLUDE (setting_id, events) FROM ($team_panes)
