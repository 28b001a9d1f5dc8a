SELECT
    team_id,
    window_start,
    sum(score)::BIGINT AS exact_score,
    (((exact_score + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INT
        AS wrapped_score,
    exact_score <> wrapped_score AS overflowed
FROM ($events)
GROUP BY team_id, window_start
