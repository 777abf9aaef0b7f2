-- The ten stations with the most movement on each local day.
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
),
daily AS (
    SELECT station_id, (ingested_at AT TIME ZONE 'Europe/Paris')::DATE AS local_date,
           coalesce(sum(abs(variation)), 0)::BIGINT AS turnover
    FROM changes
    GROUP BY ALL
)
SELECT local_date, row_number() OVER (PARTITION BY local_date ORDER BY turnover DESC, station_id)::INTEGER AS place,
       station_id, (SELECT min(name) FROM station_information i WHERE i.station_id = d.station_id) AS name, turnover
FROM daily d
QUALIFY place <= 10
