SELECT
    team_id,
    window_start,
    count(*) AS lost_events,
    sum(score)::BIGINT AS lost_score,
    expirer.user_id AS culprit_user_id,
    expirer.arrival_ms AS expired_at_ms
FROM ($timed_events) AS lost
ASOF JOIN ($record_times) AS expirer ON window_start + 10800000 <= expirer.high_ms
WHERE timing = 'DROPPED' AND lost.arrival_ms < window_start + 10800000
GROUP BY ALL
