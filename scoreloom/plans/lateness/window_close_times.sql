WITH records AS ($record_times)
SELECT
    window_start,
    window_end,
    closer.arrival_ms AS closed_at_ms,
    closer.event_id AS closed_by,
    expirer.arrival_ms AS expired_at_ms,
    expirer.event_id AS expired_by
FROM (SELECT DISTINCT window_start, window_start + 3600000 AS window_end FROM ($events))
ASOF LEFT JOIN records AS closer ON window_end <= closer.high_ms
ASOF LEFT JOIN records AS expirer ON window_end + 7200000 <= expirer.high_ms
