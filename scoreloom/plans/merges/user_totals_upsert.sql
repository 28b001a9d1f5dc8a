WITH gains AS (
    SELECT
        user_id,
        sum(score) AS gain,
        first(team_id ORDER BY arrival_ms, event_id) AS first_team_id,
        first(ts_ms ORDER BY arrival_ms, event_id) AS first_ts_ms
    FROM ($events)
    GROUP BY user_id
)
SELECT
    user_id,
    if(opening.score IS NULL, first_team_id, team_id) AS team_id,
    (coalesce(opening.score, 0) + coalesce(gain, 0))::BIGINT AS score,
    if(opening.score IS NULL, first_ts_ms, ts_ms) AS ts_ms,
    CASE
        WHEN opening.score IS NULL THEN 'inserted'
        WHEN gain IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM opening_totals AS opening FULL JOIN gains USING (user_id)
