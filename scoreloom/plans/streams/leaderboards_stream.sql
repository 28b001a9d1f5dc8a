WITH counted AS ($events),
totals AS (
    SELECT 'user' AS board, user_id AS entry_id, sum(score) AS score FROM counted GROUP BY user_id
    UNION ALL
    SELECT 'team', team_id, sum(score) FROM counted GROUP BY team_id
)
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY score DESC, entry_id)::INT AS place,
    entry_id,
    score::BIGINT AS score
FROM totals
QUALIFY place <= 100
