-- The rises and falls of each station's count, per local day.
WITH readings AS (
    SELECT station_id, ingested_at, min(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, bikes - lag(bikes) OVER by_time AS variation, lag(ingested_at) OVER by_time AS previous_at
    FROM readings
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ingested_at)
)
SELECT station_id, (ingested_at AT TIME ZONE 'Europe/Paris')::DATE AS local_date, count(*) AS readings,
       sum(greatest(variation, 0))::BIGINT AS bikes_in, sum(greatest(-variation, 0))::BIGINT AS bikes_out,
       bikes_in - bikes_out AS net_change
FROM changes
GROUP BY station_id, local_date
