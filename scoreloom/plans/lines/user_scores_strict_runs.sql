WITH checked AS ($checked_log)
SELECT file_name, user_id, sum(score)::BIGINT AS score
FROM checked
WHERE file_name NOT IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
GROUP BY file_name, user_id
