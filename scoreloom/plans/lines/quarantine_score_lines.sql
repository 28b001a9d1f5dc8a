SELECT line_id, line, reason, field_no
FROM ($checked_feed)
WHERE reason IS NOT NULL
