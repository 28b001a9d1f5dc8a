SELECT
    file_name,
    count(*) AS line_count,
    count(reason) AS invalid_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_invalid_no,
    count(reason) = 0 AS passes
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM ($checked_log)
)
GROUP BY file_name
