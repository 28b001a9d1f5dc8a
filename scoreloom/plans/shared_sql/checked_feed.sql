WITH lines AS (SELECT * FROM score_feed)
SELECT * FROM ($checked_lines)
