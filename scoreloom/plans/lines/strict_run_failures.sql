SELECT
    file_name,
    count(*) OVER (PARTITION BY file_name) AS invalid_lines,
    line_id,
    line_no,
    line,
    reason,
    field_no,
    CASE reason
        WHEN 'field_count' THEN 'Unknown input format.'
        WHEN 'not_integer' THEN format('{} is not an integer.', field_name)
        ELSE format('{} does not fit {} bits.', field_name, [64, 32, 32, 64][field_no])
    END AS message
FROM (
    SELECT
        *,
        ['user_id', 'team_id', 'score', 'ts_ms'][field_no] AS field_name,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM ($checked_log)
)
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
