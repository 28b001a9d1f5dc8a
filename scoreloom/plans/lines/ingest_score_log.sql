SELECT
    ts_ms - (ts_ms % 86400000 + 86400000) % 86400000 AS day_start,
    count(*) AS events,
    sum(score)::BIGINT AS score,
    min(ts_ms) AS min_ts_ms,
    max(ts_ms) AS max_ts_ms
FROM ($checked_log)
WHERE reason IS NULL
GROUP BY day_start
