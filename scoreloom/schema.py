"""Explicit schemas for the score tables. Schema inference is never used."""

SCORE_FIELDS = ("user_id", "team_id", "score", "ts_ms")
# Rows that match on both columns are exact duplicates of the same delivery.
ARRIVAL_ORDER = ("arrival_ms", "event_id")
# Event-time order; user_id only reduces skew when many events share a timestamp.
TIME_ORDER = ("ts_ms", "user_id")

TABLE_SCHEMAS = {
    "score_log": "line_id BIGINT, file_name STRING, line STRING",
    "score_feed": "line_id BIGINT, arrival_ms BIGINT, line STRING",
    "score_events": (
        "event_id BIGINT, user_id BIGINT, team_id INT, score INT, ts_ms BIGINT, arrival_ms BIGINT"
    ),
    "opening_totals": "user_id BIGINT, team_id INT, score INT, ts_ms BIGINT",
    "trigger_settings": (
        "setting_id BIGINT, window_ms BIGINT, early_ms BIGINT, late_ms BIGINT, "
        "lateness_ms BIGINT, accumulating BOOLEAN"
    ),
}
