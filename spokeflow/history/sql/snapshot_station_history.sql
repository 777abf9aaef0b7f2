-- The history after the current list has been merged into it on 2027-01-03.
WITH incoming AS (
    SELECT *, TIMESTAMPTZ '2027-01-03 00:00:00+00' AS run_time
    FROM (SELECT DISTINCT * FROM station_information WHERE station_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY station_id) = 1
),
stored AS (
    SELECT v.* REPLACE (coalesce(v.valid_to, i.run_time) AS valid_to)
    FROM station_versions v
    LEFT JOIN incoming i ON i.station_id = v.station_id AND (i.name, i.capacity) IS DISTINCT FROM (v.name, v.capacity)
)
SELECT * FROM stored
UNION ALL
SELECT md5(station_id || '|2027-01-03 00:00:00.000000'), *, NULL
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.station_id = i.station_id AND s.valid_to IS NULL)
