-- Every hour of a station's life with its last reading before the hour's end.
WITH readings AS (
    SELECT station_id, ingested_at, min(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT station_id,
           unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(ingested_at)), max(ingested_at), INTERVAL 1 HOUR))
               AS snapshot_hour
    FROM readings
    GROUP BY station_id
)
SELECT g.station_id, snapshot_hour, bikes AS num_bikes_available, ingested_at AS observed_at,
       ((epoch(snapshot_hour) - epoch(time_bucket(INTERVAL 1 HOUR, ingested_at))) / 3600)::INTEGER AS hours_stale
FROM grid g
ASOF JOIN readings r ON g.station_id = r.station_id AND snapshot_hour + INTERVAL 1 HOUR > ingested_at
