-- The mean level of each hour, its mean over 24 hours, and the temperature.
WITH levels AS (
    SELECT station_id, time_bucket(INTERVAL 1 HOUR, ingested_at) AS snapshot_hour, avg(num_bikes_available) AS level
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
forecast AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
),
hourly AS (
    SELECT snapshot_hour, count(*) AS stations, avg(level) AS mean_bikes FROM levels GROUP BY ALL
)
SELECT hourly.*,
       avg(mean_bikes) OVER (ORDER BY epoch(snapshot_hour) RANGE 23 * 3600 PRECEDING) AS mean_bikes_24h,
       temperature_2m AS temperature
FROM hourly
LEFT JOIN forecast ON time = snapshot_hour
