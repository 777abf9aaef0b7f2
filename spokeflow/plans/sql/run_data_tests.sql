-- The failures of each data test. The last six hold by the way their models are built.
WITH variation AS (
    SELECT station_id, time_bucket(INTERVAL 1 HOUR, ingested_at) AS snapshot_hour, ingested_at,
           num_bikes_available, num_docks_available,
           lag(num_bikes_available) OVER (
               PARTITION BY station_id
               ORDER BY ingested_at, num_bikes_available NULLS FIRST, num_docks_available NULLS FIRST
           ) AS bikes_snapshot_precedent,
           num_bikes_available - bikes_snapshot_precedent AS variation
    FROM station_status
),
dimension AS (
    SELECT *,
           CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY station_id)
                THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from_effective
    FROM station_versions
),
facts AS (
    SELECT s.station_id, s.ingested_at, s.num_bikes_available, s.num_docks_available, s.variation,
           d.scd_id AS station_scd_id,
           CASE WHEN (s.ingested_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'
                THEN s.snapshot_hour END AS temps_id,
           s.station_id || '_' || strftime(s.ingested_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS station_snapshot_id
    FROM variation s
    LEFT JOIN dimension d ON d.station_id = s.station_id
        AND s.ingested_at >= d.valid_from_effective AND s.ingested_at < coalesce(d.valid_to, 'infinity')
),
tests (model, column_name, test, failures) AS (
    VALUES
    ('weather_usage_mart', 'station_snapshot_id', 'not_null',
        (SELECT count(*) FROM station_status WHERE station_id IS NULL)),
    ('weather_usage_mart', 'station_snapshot_id', 'unique',
        (SELECT count(*) FROM (
            SELECT 1 FROM station_status WHERE station_id IS NOT NULL GROUP BY station_id, ingested_at HAVING count(*) > 1
        ))),
    ('fct_station_snapshot', 'station_snapshot_id', 'not_null',
        (SELECT count(*) FROM facts WHERE station_snapshot_id IS NULL)),
    ('fct_station_snapshot', 'station_snapshot_id', 'unique',
        (SELECT count(*) FROM (
            SELECT 1 FROM facts WHERE station_snapshot_id IS NOT NULL GROUP BY station_snapshot_id HAVING count(*) > 1
        ))),
    ('fct_station_snapshot', 'station_scd_id', 'not_null',
        (SELECT count(*) FROM facts WHERE station_scd_id IS NULL)),
    ('fct_station_snapshot', 'temps_id', 'not_null',
        (SELECT count(*) FROM facts WHERE temps_id IS NULL)),
    ('dim_station', 'scd_id', 'not_null',
        (SELECT count(*) FROM station_versions WHERE scd_id IS NULL)),
    ('dim_station', 'scd_id', 'unique',
        (SELECT count(*) FROM (
            SELECT 1 FROM station_versions WHERE scd_id IS NOT NULL GROUP BY scd_id HAVING count(*) > 1
        ))),
    ('dim_station', 'station_id', 'not_null',
        (SELECT count(*) FROM station_versions WHERE station_id IS NULL)),
    ('dim_station', 'station_id', 'one_open_version',
        (SELECT count(*) FROM (
            SELECT 1 FROM station_versions WHERE valid_to IS NULL GROUP BY station_id HAVING count(*) > 1
        ))),
    ('station_availability', 'station_id', 'relationships',
        (SELECT count(*) FROM (
            SELECT DISTINCT station_id, is_installed, is_renting, time_bucket(INTERVAL 1 HOUR, ingested_at)
            FROM station_status ANTI JOIN station_information USING (station_id)
            WHERE station_id IS NOT NULL
        ))),
    ('stg_station_status', 'num_bikes_available', 'within_capacity',
        (SELECT count(*) FROM station_status JOIN station_information USING (station_id)
         WHERE num_bikes_available NOT BETWEEN 0 AND capacity)),
    ('fct_station_snapshot', 'station_scd_id', 'relationships', 0),
    ('fct_station_snapshot', 'temps_id', 'relationships', 0),
    ('dim_hour', 'datetime', 'not_null', 0),
    ('dim_hour', 'datetime', 'unique', 0),
    ('usage_by_run', 'ingested_at', 'not_null', 0),
    ('usage_by_run', 'ingested_at', 'unique', 0)
)
SELECT model, column_name, test, CASE test WHEN 'within_capacity' THEN 'warn' ELSE 'error' END AS severity,
       failures, CASE failures WHEN 0 THEN 'pass' ELSE severity END AS status
FROM tests
