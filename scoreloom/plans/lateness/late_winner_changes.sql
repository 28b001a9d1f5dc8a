WITH sums AS (
    SELECT
        window_start,
        team_id,
        sum(score) FILTER (timing = 'ON_TIME') AS on_time,
        sum(score) FILTER (timing <> 'DROPPED') AS kept,
        sum(score) AS total
    FROM ($timed_events)
    GROUP BY window_start, team_id
)
SELECT
    window_start,
    first(team_id ORDER BY on_time DESC, team_id) FILTER (on_time IS NOT NULL) AS on_time_winner,
    first(team_id ORDER BY kept DESC, team_id) FILTER (kept IS NOT NULL) AS kept_winner,
    first(team_id ORDER BY total DESC, team_id) AS full_winner,
    (on_time_winner = full_winner AND kept_winner = full_winner) IS NOT TRUE AS changed
FROM sums
GROUP BY window_start
