SELECT
    team_id,
    window_start,
    sum(score)::BIGINT AS score,
    count(*) AS events,
    count(DISTINCT load_start) AS loads,
    max(load_start) AS last_load_start
FROM (
    SELECT *, arrival_ms - (arrival_ms % 86400000 + 86400000) % 86400000 AS load_start
    FROM ($events)
)
GROUP BY team_id, window_start
