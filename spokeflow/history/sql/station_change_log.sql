-- Each version that differs from the one before in name or capacity.
WITH versions AS (
    SELECT *
    FROM station_versions
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, valid_from ORDER BY capacity DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
)
SELECT station_id, valid_from AS changed_at,
       lag(name) OVER by_time AS old_name, name AS new_name, old_name IS DISTINCT FROM name AS renamed,
       lag(capacity) OVER by_time AS old_capacity, capacity AS new_capacity, capacity - old_capacity AS capacity_change
FROM versions
WINDOW by_time AS (PARTITION BY station_id ORDER BY valid_from)
QUALIFY row_number() OVER by_time > 1 AND (renamed OR old_capacity IS DISTINCT FROM capacity)
