SELECT *
FROM (
    SELECT
        setting_id,
        window_ms,
        coalesce(early_ms, 0) AS early_ms,
        coalesce(late_ms, 0) AS late_ms,
        coalesce(lateness_ms, 0) AS lateness_ms,
        coalesce(accumulating, false) AS accumulating
    FROM trigger_settings
)
WHERE window_ms > 0 AND least(early_ms, late_ms, lateness_ms) >= 0
