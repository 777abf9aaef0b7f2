-- Per hour, the stations seen against those between their first and last report.
WITH reports AS (
    SELECT DISTINCT station_id, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour
    FROM station_status
    WHERE station_id IS NOT NULL
),
lifetimes AS (
    SELECT min(hour) AS first_hour, max(hour) AS last_hour FROM reports GROUP BY station_id
),
hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS snapshot_hour FROM reports
)
SELECT *, seen / nullif(expected, 0) AS completeness
FROM (
    SELECT snapshot_hour,
           (SELECT count(*) FROM lifetimes WHERE snapshot_hour BETWEEN first_hour AND last_hour) AS expected,
           (SELECT count(*) FROM reports WHERE hour = snapshot_hour) AS seen
    FROM hours
)
