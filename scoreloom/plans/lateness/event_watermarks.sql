SELECT
    event_id,
    arrival_ms,
    ts_ms,
    max(ts_ms) OVER earlier - 1 AS watermark_ms,
    greatest(max(ts_ms) OVER earlier - ts_ms, 0) AS behind_ms
FROM (SELECT DISTINCT event_id, arrival_ms, ts_ms FROM ($events))
WINDOW earlier AS (ORDER BY arrival_ms, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
