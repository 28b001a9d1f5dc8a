SELECT * FROM ($user_panes)
