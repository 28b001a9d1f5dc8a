SELECT
    team_id,
    window_start,
    sum(score) FILTER (timing <> 'DROPPED')::BIGINT AS published_score,
    sum(score)::BIGINT AS corrected_score,
    count(*) FILTER (timing = 'DROPPED') AS recovered_events
FROM ($timed_events)
GROUP BY team_id, window_start
HAVING recovered_events > 0
