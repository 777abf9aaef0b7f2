-- Status rows without a station, a valid version or a covered hour.
WITH dimension AS (
    SELECT *,
           CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY station_id)
                THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from_effective
    FROM station_versions
),
flagged AS (
    SELECT station_id, ingested_at, station_id IS NULL AS no_station_id,
           NOT EXISTS (
               SELECT 1
               FROM dimension d
               WHERE d.station_id = s.station_id
                 AND s.ingested_at >= d.valid_from_effective AND s.ingested_at < coalesce(d.valid_to, 'infinity')
           ) AS no_version,
           (ingested_at AT TIME ZONE 'UTC')::DATE NOT BETWEEN DATE '2026-07-01' AND DATE '2026-12-31' AS no_hour
    FROM station_status s
)
SELECT * FROM flagged WHERE no_station_id OR no_version OR no_hour
