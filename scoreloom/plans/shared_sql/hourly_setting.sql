SELECT
    0 AS setting_id,
    3600000 AS window_ms,
    300000 AS early_ms,
    600000 AS late_ms,
    7200000 AS lateness_ms,
    true AS accumulating
