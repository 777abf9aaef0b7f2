-- Each reading weighted by the microseconds it held on either side of midnight.
WITH readings AS (
    SELECT station_id, ingested_at, min(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
holds AS (
    SELECT station_id, bikes, (ingested_at AT TIME ZONE 'UTC')::DATE AS day, epoch_us(ingested_at) AS starts,
           epoch_us(lead(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at)) AS replaced,
           least(replaced, starts + 7200000000) AS ends, epoch_us((day + 1)::TIMESTAMP) AS midnight
    FROM readings
    QUALIFY replaced IS NOT NULL
),
pieces AS (
    SELECT station_id, bikes, day, least(ends, midnight) - starts AS held FROM holds
    UNION ALL
    SELECT station_id, bikes, day + 1, ends - midnight FROM holds WHERE ends > midnight
)
SELECT station_id, day AS utc_date, sum(held) / 1e6 AS covered_seconds, sum(bikes * held) / sum(held) AS mean_bikes,
       sum(if(bikes <= 0, held, 0)) / sum(held) AS empty_share
FROM pieces
GROUP BY ALL
