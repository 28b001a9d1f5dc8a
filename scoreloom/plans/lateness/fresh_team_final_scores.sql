SELECT
    team_id,
    window_start,
    window_start + 3600000 AS window_end,
    coalesce(sum(score) FILTER (timing <> 'DROPPED'), 0)::BIGINT AS score,
    coalesce(sum(score) FILTER (timing = 'ON_TIME'), 0)::BIGINT AS on_time_score,
    coalesce(sum(score) FILTER (timing = 'LATE'), 0)::BIGINT AS late_score,
    coalesce(sum(score) FILTER (timing = 'DROPPED'), 0)::BIGINT AS dropped_score,
    count(*) FILTER (timing = 'LATE') AS late_events,
    count(*) FILTER (timing = 'DROPPED') AS dropped_events
FROM ($timed_events)
GROUP BY team_id, window_start
