WITH settings AS ($valid_settings)
SELECT setting_id, team_id, window_start, sum(score)::BIGINT AS score, count(*) AS events
FROM ($kept_events)
GROUP BY ALL
