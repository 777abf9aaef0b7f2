-- The correlation of each station's hourly level with temperature and rain.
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
cases AS (
    SELECT station_id, level AS y, temperature_2m AS t, precipitation AS p
    FROM levels
    JOIN forecast ON time = snapshot_hour
    WHERE t IS NOT NULL AND p IS NOT NULL
)
SELECT station_id, count(*) AS n_hours,
       if(min(t) < max(t) AND min(y) < max(y), corr(t, y), NULL) AS temperature_corr,
       if(min(p) < max(p) AND min(y) < max(y), corr(p, y), NULL) AS precipitation_corr
FROM cases
GROUP BY ALL
