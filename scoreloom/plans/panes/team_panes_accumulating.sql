WITH settings AS ($hourly_setting)
SELECT * EXCLUDE (setting_id, events) FROM ($team_panes)
