-- The hourly levels of each walkable group's stations, added up and summarised per local day.
-- The inputs of the recursion are materialized; inlined, they can crash DuckDB.
WITH RECURSIVE positions AS MATERIALIZED (
    SELECT station_id, lat, lon
    FROM station_information
    WHERE station_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1
),
distances AS MATERIALIZED (
    SELECT a.station_id, b.station_id AS other_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS metres
    FROM positions a
    JOIN positions b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND a.station_id <> b.station_id
),
reached AS (
    SELECT station_id, station_id AS other_id FROM positions
    UNION
    SELECT r.station_id, d.other_id FROM reached r JOIN distances d ON d.station_id = r.other_id AND d.metres <= 400
),
members AS MATERIALIZED (
    SELECT station_id, min(other_id) AS group_id FROM reached GROUP BY ALL
),
levels AS MATERIALIZED (
    SELECT group_id, station_id, epoch_us(ingested_at) // 3600000000 AS hour,
           timezone('Europe/Paris', ingested_at)::DATE AS local_date, avg(num_bikes_available) AS level
    FROM station_status
    JOIN members USING (station_id)
    WHERE num_bikes_available IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT group_id, local_date, hour, sum(level) AS bikes, min(level) AS lowest, max(level) AS highest
    FROM levels
    GROUP BY ALL
)
SELECT group_id, local_date, count(*) AS hours_reported, avg(bikes) AS mean_bikes,
       count(*) FILTER (lowest < 1) AS hours_any_empty, count(*) FILTER (highest < 1) AS hours_all_empty
FROM hours
GROUP BY ALL
