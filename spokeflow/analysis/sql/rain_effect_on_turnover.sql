-- The mean change of level from one hour to the next, by local time and sky.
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
)
SELECT isodow(b.snapshot_hour AT TIME ZONE 'Europe/Paris') > 5 AS est_weekend,
       hour(b.snapshot_hour AT TIME ZONE 'Europe/Paris')::INTEGER AS heure,
       CASE WHEN precipitation > 0 THEN 'wet' WHEN precipitation IS NULL THEN 'unknown' ELSE 'dry' END AS sky,
       count(*) AS moves, avg(abs(b.level - a.level)) AS mean_move
FROM levels a
JOIN levels b ON b.station_id = a.station_id AND b.snapshot_hour = a.snapshot_hour + INTERVAL 1 HOUR
LEFT JOIN forecast ON time = b.snapshot_hour
GROUP BY ALL
