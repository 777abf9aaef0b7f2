-- The current list against the open versions.
WITH opened AS (
    SELECT station_id, count(*) AS variants, min(name) AS name, min(capacity) AS capacity
    FROM (SELECT DISTINCT station_id, name, capacity FROM station_versions WHERE valid_to IS NULL)
    WHERE station_id IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT station_id, count(*) AS variants, min(name) AS name, min(capacity) AS capacity
    FROM (SELECT DISTINCT station_id, name, capacity FROM station_information)
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT station_id,
       CASE WHEN o.variants > 1 OR n.variants > 1 THEN 'conflict'
            WHEN o.variants IS NULL THEN 'new'
            WHEN n.variants IS NULL THEN 'missing'
            WHEN (o.name, o.capacity) IS DISTINCT FROM (n.name, n.capacity) THEN 'changed'
            ELSE 'unchanged' END AS status,
       if(status = 'conflict', NULL, o.name) AS old_name,
       if(status = 'conflict', NULL, n.name) AS new_name,
       if(status = 'conflict', NULL, o.capacity) AS old_capacity,
       if(status = 'conflict', NULL, n.capacity) AS new_capacity
FROM opened o
FULL JOIN listed n USING (station_id)
