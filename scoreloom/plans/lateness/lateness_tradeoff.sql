WITH verdicts AS (
    SELECT *, high_ms >= window_start + 3600000 + 60000 * lateness_minutes AS is_dropped
    FROM (SELECT *, unnest(range(0, 361, 10)) AS lateness_minutes FROM ($watched_events))
)
SELECT
    lateness_minutes::INT AS lateness_minutes,
    count(*) FILTER (NOT is_dropped) AS kept_events,
    count(*) FILTER (is_dropped) AS dropped_events,
    coalesce(sum(score) FILTER (is_dropped), 0)::BIGINT AS dropped_score,
    count(DISTINCT (team_id, window_start)) FILTER (is_dropped) AS affected_windows
FROM range(0, 361, 10) AS choices (lateness_minutes) LEFT JOIN verdicts USING (lateness_minutes)
GROUP BY ALL
