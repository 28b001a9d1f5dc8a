-- The events, with whether each is the one original among the deliveries of its id.
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ms) = 1 AS is_original
FROM ($events)
