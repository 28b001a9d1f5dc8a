SELECT
    team_id,
    window_start,
    coalesce(sum(score) FILTER (is_original), 0)::BIGINT AS score,
    sum(score)::BIGINT AS raw_score,
    count(*) FILTER (NOT is_original) AS repeats
FROM ($deliveries)
GROUP BY team_id, window_start
