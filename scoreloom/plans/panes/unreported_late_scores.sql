WITH settings AS ($hourly_setting),
shown AS (
    SELECT team_id, window_start, max(events) AS events, arg_max(score, events) AS score
    FROM ($team_panes)
    GROUP BY team_id, window_start
),
accepted AS (
    SELECT team_id, window_start, count(*) AS events, sum(score)::BIGINT AS score
    FROM ($kept_events)
    GROUP BY team_id, window_start
)
SELECT
    team_id,
    window_start,
    accepted.events - shown.events AS unreported_events,
    accepted.score - shown.score AS unreported_score
FROM accepted JOIN shown USING (team_id, window_start)
WHERE unreported_events > 0 AND window_start + 10800000 <= (SELECT max(ts_ms) FROM ($events))
