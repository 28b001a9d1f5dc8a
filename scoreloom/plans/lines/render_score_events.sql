SELECT
    event_id,
    format(
        'User: {} Team: {} Score: {} Timestamp: {}',
        coalesce(user_id::VARCHAR, 'null'),
        coalesce(team_id::VARCHAR, 'null'),
        coalesce(score::VARCHAR, 'null'),
        coalesce(ts_ms::VARCHAR, 'null')
    ) AS printed
FROM score_events
