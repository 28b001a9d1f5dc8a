WITH paused AS (
    SELECT *, ts_ms::HUGEINT - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause_ms
    FROM ($events)
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 600000) OVER (PARTITION BY user_id ORDER BY ts_ms) AS n
    FROM paused
)
SELECT
    user_id,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms,
    count(*) AS events,
    sum(score)::BIGINT AS score
FROM numbered
GROUP BY user_id, n
