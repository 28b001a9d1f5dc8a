SELECT
    file_name,
    count(*) AS events,
    count(*) FILTER (behind_ms > 0) AS out_of_order,
    max(behind_ms) AS max_behind_ms
FROM (
    SELECT *, max(ts_ms) OVER (PARTITION BY file_name ORDER BY line_id) - ts_ms AS behind_ms
    FROM ($checked_log)
    WHERE reason IS NULL
)
GROUP BY file_name
