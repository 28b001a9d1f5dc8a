WITH lines AS (SELECT * FROM score_log)
SELECT * FROM ($checked_lines)
