WITH volumes AS (
    SELECT user_id, window_start, sum(abs(score::BIGINT))::BIGINT AS volume
    FROM ($events)
    GROUP BY ALL
),
medians AS (
    SELECT window_start, list(volume ORDER BY volume)[(count(*) + 1) // 2] AS median_volume
    FROM volumes
    GROUP BY window_start
),
judged AS (
    SELECT *, volume > 20 * median_volume AS suspect
    FROM ($events) JOIN volumes USING (user_id, window_start) JOIN medians USING (window_start)
)
SELECT
    team_id,
    window_start,
    coalesce(sum(score) FILTER (NOT suspect), 0)::BIGINT AS score,
    coalesce(sum(score) FILTER (suspect), 0)::BIGINT AS withheld_score,
    count(DISTINCT user_id) FILTER (suspect) AS suspects,
    median_volume
FROM judged
GROUP BY team_id, window_start, median_volume
