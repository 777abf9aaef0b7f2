-- The number of rows that each model should have.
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
)
SELECT 'stg_station_status' AS model, 'view' AS materialized, count(*) AS row_count FROM station_status
UNION ALL SELECT 'stg_station_information', 'view', count(*) FROM station_information
UNION ALL SELECT 'stg_weather', 'view', count(*) FROM weather
UNION ALL SELECT 'station_variation', 'view', count(*) FROM station_status
UNION ALL SELECT 'weather_usage_mart', 'table', count(*) FROM station_status
UNION ALL SELECT 'station_availability', 'table', count(*) FROM (
    SELECT DISTINCT station_id, is_installed, is_renting, time_bucket(INTERVAL 1 HOUR, ingested_at) FROM station_status
)
UNION ALL SELECT 'usage_by_run', 'table', count(DISTINCT ingested_at) FROM station_status
UNION ALL SELECT 'dim_station', 'table', count(*) FROM station_versions
UNION ALL SELECT 'dim_hour', 'table', 24 * (DATE '2027-01-01' - DATE '2026-07-01')
UNION ALL SELECT 'fct_station_snapshot', 'table', count(*) FROM facts
