-- The rows of "lines" with their fields, and the reason if they are invalid.
WITH split AS (
    SELECT *, regexp_split_to_array(regexp_replace(line, '[ \t-\r]+\z', ''), '[ \t-\r]') AS fields
    FROM lines
),
judged AS (
    SELECT
        *,
        [
            CASE
                WHEN NOT regexp_full_match(fields[n], '[+-]?[0-9]+') THEN 'not_integer'
                WHEN try_cast(fields[n] AS BIGINT) IS NULL THEN 'out_of_range'
                WHEN n IN (2, 3) AND try_cast(fields[n] AS INT) IS NULL THEN 'out_of_range'
            END
            FOR n IN [1, 2, 3, 4]
        ] AS faults,
        CASE WHEN len(fields) = 4 THEN list_position([f IS NOT NULL FOR f IN faults], true) END
            AS field_no
    FROM split
)
SELECT
    * EXCLUDE (fields, faults),
    CASE
        WHEN line IS NULL THEN 'null_line'
        WHEN len(fields) <> 4 THEN 'field_count'
        ELSE faults[field_no]
    END AS reason,
    try_cast(fields[1] AS BIGINT) AS user_id,
    try_cast(fields[2] AS INT) AS team_id,
    try_cast(fields[3] AS INT) AS score,
    try_cast(fields[4] AS BIGINT) AS ts_ms
FROM judged
