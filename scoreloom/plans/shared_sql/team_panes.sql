-- Every pane under each row of "settings", summed from the events that it holds.
WITH kept AS (
    SELECT
        *,
        high_ms < window_start + window_ms
            OR row_number() OVER (
                PARTITION BY setting_id, team_id, window_start ORDER BY arrival_ms, event_id
            ) = 1 AS in_on_time
    FROM ($kept_events)
),
records AS ($record_times),
opened AS (
    SELECT
        setting_id, early_ms, late_ms, lateness_ms, team_id, window_start,
        window_start + window_ms AS window_end,
        min(arrival_ms) AS opened_ms
    FROM kept
    GROUP BY ALL
),
schedules AS (
    SELECT
        opened.*,
        greatest(opened_ms, coalesce(closer.arrival_ms, end_ms)) AS on_time_ms,
        coalesce(expirer.arrival_ms, end_ms) AS expired_ms
    FROM (SELECT *, (SELECT max(arrival_ms) FROM ($events)) AS end_ms FROM opened) AS opened
    ASOF LEFT JOIN records AS closer ON window_end <= closer.high_ms
    ASOF LEFT JOIN records AS expirer ON window_end + lateness_ms <= expirer.high_ms
),
firings AS (
    SELECT *, 'EARLY' AS pane_kind, range(opened_ms + early_ms, on_time_ms, early_ms) AS times
    FROM schedules WHERE early_ms > 0
    UNION ALL
    SELECT *, 'ON_TIME', [on_time_ms] FROM schedules
    UNION ALL
    SELECT *, 'LATE', range(on_time_ms + late_ms, expired_ms, late_ms)
    FROM schedules WHERE late_ms > 0
),
panes AS (
    SELECT
        setting_id, team_id, window_start, window_end, pane_kind,
        generate_subscripts(times, 1) * (pane_kind <> 'ON_TIME')::INT AS pane_index,
        unnest(times) AS pane_time_ms
    FROM firings
)
SELECT
    setting_id, team_id, window_start, pane_kind, pane_index::INT AS pane_index, window_end,
    pane_time_ms, sum(score)::BIGINT AS score, count(*) AS events
FROM panes JOIN kept USING (setting_id, team_id, window_start)
WHERE CASE pane_kind
    WHEN 'EARLY' THEN arrival_ms <= pane_time_ms
    WHEN 'ON_TIME' THEN in_on_time
    ELSE arrival_ms <= pane_time_ms AND (accumulating OR NOT in_on_time)
END
GROUP BY ALL
