-- A version ends at the first load that differs from it. A load starts one if it differs from the load before or,
-- being the station's first, from every open version.
WITH accepted AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM station_loads WHERE station_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY station_id, captured_at) = 1
),
starts AS (
    SELECT *, lag((name, capacity)) OVER (PARTITION BY station_id ORDER BY captured_at) AS before
    FROM accepted
    QUALIFY before IS DISTINCT FROM (name, capacity)
)
SELECT station_id, name, capacity, valid_from,
       coalesce(valid_to, (
           SELECT min(captured_at)
           FROM accepted a
           WHERE a.station_id = v.station_id AND (a.name, a.capacity) IS DISTINCT FROM (v.name, v.capacity)
       )) AS valid_to,
       false AS is_new
FROM station_versions v
UNION ALL
SELECT station_id, name, capacity, captured_at,
       lead(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at), true
FROM starts s
WHERE before IS NOT NULL OR NOT EXISTS (
    SELECT 1
    FROM station_versions v
    WHERE v.station_id = s.station_id AND v.valid_to IS NULL
      AND (v.name, v.capacity) IS NOT DISTINCT FROM (s.name, s.capacity)
)
