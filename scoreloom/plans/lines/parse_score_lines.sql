SELECT
    line_id, user_id, team_id, score, ts_ms,
    CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts_ms) END
        AS event_time
FROM ($checked_feed)
WHERE reason IS NULL
