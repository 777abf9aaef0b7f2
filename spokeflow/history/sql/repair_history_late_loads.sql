-- The differences between the history of the punctual loads and that of all loads.
WITH editions AS (
    SELECT 'new' AS edition, * FROM station_loads
    UNION ALL
    SELECT 'old', * FROM station_loads WHERE epoch_us(loaded_at) - epoch_us(captured_at) <= 24 * 3600 * 1000000::BIGINT
),
clear_loads AS (
    SELECT *
    FROM (SELECT DISTINCT edition, station_id, captured_at, name, capacity FROM editions WHERE station_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY edition, station_id, captured_at) = 1
),
starts AS (
    SELECT *
    FROM clear_loads
    QUALIFY lag((name, capacity)) OVER (PARTITION BY edition, station_id ORDER BY captured_at)
        IS DISTINCT FROM (name, capacity)
),
history AS (
    SELECT edition, station_id, captured_at AS valid_from, name, capacity,
           lead(captured_at) OVER (PARTITION BY edition, station_id ORDER BY captured_at) AS valid_to
    FROM starts
)
SELECT station_id, valid_from,
       CASE WHEN o.edition IS NULL THEN 'insert' WHEN n.edition IS NULL THEN 'delete' ELSE 'update' END AS action,
       if(n.edition IS NULL, o.name, n.name) AS name,
       if(n.edition IS NULL, o.capacity, n.capacity) AS capacity,
       if(n.edition IS NULL, o.valid_to, n.valid_to) AS valid_to
FROM (SELECT * FROM history WHERE edition = 'old') o
FULL JOIN (SELECT * FROM history WHERE edition = 'new') n USING (station_id, valid_from)
WHERE o.edition IS NULL OR n.edition IS NULL OR o.valid_to IS DISTINCT FROM n.valid_to
