SELECT
    arrival_ms - (arrival_ms % 3600000 + 3600000) % 3600000 AS arrival_hour,
    count(*) FILTER (reason IS NULL) AS stored_events,
    count(reason) AS quarantined_lines,
    coalesce(sum(score) FILTER (reason IS NULL), 0)::BIGINT AS score
FROM ($checked_feed)
GROUP BY arrival_hour
