-- The events as the hourly job with 120 minutes of allowed lateness takes them.
SELECT
    *,
    CASE
        WHEN high_ms >= window_start + 10800000 THEN 'DROPPED'
        WHEN high_ms >= window_start + 3600000 THEN 'LATE'
        ELSE 'ON_TIME'
    END AS timing
FROM ($watched_events)
