-- A version for each load in which a station's name or capacity is new.
WITH accepted AS (
    SELECT *
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM station_loads WHERE station_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY station_id, captured_at) = 1
),
starts AS (
    SELECT *
    FROM accepted
    QUALIFY lag((name, capacity)) OVER (PARTITION BY station_id ORDER BY captured_at) IS DISTINCT FROM (name, capacity)
)
SELECT md5(station_id || '|' || strftime(captured_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       station_id, station_code, name, lat, lon, capacity, captured_at AS valid_from,
       lead(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at) AS valid_to
FROM starts
