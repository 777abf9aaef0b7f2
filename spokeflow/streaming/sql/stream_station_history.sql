-- The history of all loads, in order of capture.
WITH clear_loads AS (
    SELECT *
    FROM (SELECT DISTINCT station_id, captured_at, name, capacity FROM station_loads WHERE station_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY station_id, captured_at) = 1
),
starts AS (
    SELECT *
    FROM clear_loads
    QUALIFY lag((name, capacity)) OVER (PARTITION BY station_id ORDER BY captured_at)
        IS DISTINCT FROM (name, capacity)
)
SELECT station_id, captured_at AS valid_from, name, capacity,
       lead(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at) AS valid_to
FROM starts
