-- The gaps between consecutive served hours.
WITH hourly_rows AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour, count(*) AS snapshots
    FROM station_status
    GROUP BY ALL
)
SELECT hour + INTERVAL 1 HOUR AS first_hour, lead(hour) OVER (ORDER BY hour) - INTERVAL 1 HOUR AS last_hour,
       (epoch(last_hour) - epoch(hour))::BIGINT // 3600 AS n_hours
FROM hourly_rows
QUALIFY n_hours > 0
