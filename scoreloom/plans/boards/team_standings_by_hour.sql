WITH played AS (SELECT team_id, window_start, sum(score) AS score FROM ($events) GROUP BY ALL),
hours AS (SELECT DISTINCT window_start FROM played),
teams AS (SELECT team_id, min(window_start) AS since FROM played GROUP BY team_id),
listed AS (
    SELECT
        window_start,
        team_id,
        coalesce(score, 0)::BIGINT AS hour_score,
        sum(score) OVER (PARTITION BY team_id ORDER BY window_start)::BIGINT AS total_score
    FROM teams JOIN hours ON window_start >= since LEFT JOIN played USING (team_id, window_start)
)
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS place
FROM listed
