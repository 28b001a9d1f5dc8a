WITH settings AS ($valid_settings)
SELECT * EXCLUDE (events) FROM ($team_panes)
